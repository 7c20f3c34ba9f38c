"""adtrail: retail-media attribution on Spark.

Links ad impressions to the purchases that follow them.  CSV feeds land as
all-text raw tables with lineage, are typed and deduplicated into bronze and
silver layers, advertising tokens are resolved to customer accounts, each
purchased line item is credited to the member's last impression inside a
lookback window, and cohort, quality and profiling reports are derived from
the result.  Every step is a DataFrame-in, DataFrame-out function so Catalyst
plans the whole chain; nothing is collected to the driver.
"""

__version__ = "0.1.0"
