"""The warehouse model as lazily composed DataFrames.

``Model`` turns the six raw feeds into every bronze, silver and gold table.
Nothing runs until an action: each property only builds a logical plan, and
Catalyst prunes columns and pushes filters down to the Parquet scans of the
raw feeds.  The same class serves stored tables: pass silver DataFrames read
back from the warehouse and gold is planned from them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators import attribution, feeds, identity, reporting
from adtrail.operators.asof import CELL_ROWS
from adtrail.session import materialize


# Silver impression columns last-touch attribution needs.
TOUCH_IMPRESSION_COLUMNS = ("impression_id", "request_timestamp", "campaign_id", "partner_id",
                            "creative_id", "cookie_token", "ttd_id_token", "device_id_token")


class Model:
    """Bronze, silver and gold tables over a set of raw feeds."""

    def __init__(self, raw: dict[str, DataFrame], *, skew_safe: bool = True,
                 cell_rows: int = CELL_ROWS,
                 lookback_days: int = attribution.LOOKBACK_DAYS,
                 silver_tables: dict[str, DataFrame] | None = None,
                 short_ids: bool = False, credit_columns: tuple[str, ...] | None = None):
        self.raw = raw
        self.skew_safe = skew_safe
        self.cell_rows = cell_rows
        self.lookback_days = lookback_days
        # Exposures and credits then hold impression ids as 16 bytes instead of text, for
        # reports that only compare or count them.
        self.short_ids = short_ids
        # The columns of attributed conversions that are read; all if not given.
        self.credit_columns = list(credit_columns or attribution.ATTRIBUTED_COLUMNS)
        self._silver_override = silver_tables or {}
        self._bronze: dict[str, DataFrame] = {}
        self._silver: dict[str, DataFrame] = {}

    # -- bronze and silver ---------------------------------------------------
    def typed(self, name: str) -> DataFrame:
        return feeds.typed(self.raw[name], feeds.FEEDS[name])

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = feeds.bronze(self.raw[name], feeds.FEEDS[name],
                                              skew_safe=self.skew_safe)
        return self._bronze[name]

    def silver(self, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        """Silver table ``name``; with ``columns``, just those (see ``feeds.silver``)."""
        if name in self._silver_override:
            stored = self._silver_override[name]
            return stored.select(*columns) if columns else stored
        cache_key = (name, columns)
        if cache_key not in self._silver:
            self._silver[cache_key] = feeds.silver(self.raw[name], feeds.FEEDS[name],
                                                   list(columns) if columns else None)
        return self._silver[cache_key]

    # -- identity --------------------------------------------------------------
    @cached_property
    def token_union(self) -> DataFrame:
        return identity.token_union(self.silver("cookie_proxy"), self.silver("ttd_match"),
                                    self.silver("device_match"))

    @cached_property
    def identity_map(self) -> DataFrame:
        if "identity_map" in self._silver_override:
            return self._silver_override["identity_map"]
        return identity.identity_map(self.token_union, self.silver("member_proxy"))

    @cached_property
    def resolution_map(self) -> DataFrame:
        """Identity map for the waterfall (stored map if given, else built without distinct)."""
        if "identity_map" in self._silver_override:
            return self._silver_override["identity_map"]
        return identity.resolution_map(self.silver("cookie_proxy"), self.silver("ttd_match"),
                                       self.silver("device_match"), self.silver("member_proxy"))

    def exposures(self, *columns: str) -> DataFrame:
        """Exposures with just ``columns``, so that texts no report asked for are never read or shuffled."""
        return self._with_ids(self._short_exposures(*columns))

    def _with_ids(self, rows: DataFrame) -> DataFrame:
        """Impression ids of 16 bytes as text, unless the reports take them short."""
        if self.short_ids or "impression_id" not in rows.columns:
            return rows
        return rows.withColumn("impression_id", F.lower(F.hex("impression_id")))

    def _short_exposures(self, *columns: str) -> DataFrame:
        own = [{"exposure_timestamp": "request_timestamp"}.get(c, c) for c in columns if c not in ("member_token", "match_source")]
        seen = self.silver("impressions") if "impressions" in self._silver_override else self.typed("impressions")
        return identity.exposures(self.short_impressions(*own, identity.TOKEN_SET), self.resolution_map, list(columns), seen)

    def short_impressions(self, *columns: str, tokened: bool = True) -> DataFrame:
        """Silver impressions with ids and tokens as digests of 16 bytes; only those that have a token if ``tokened``."""
        short = {"impression_id": F.unhex("impression_id"), identity.TOKEN_SET: identity.token_set()}
        stored = "impressions" in self._silver_override
        rows = (self.silver("impressions") if stored else self.typed("impressions")).withColumns(short)
        if tokened:
            rows = rows.where(F.col(identity.TOKEN_SET).isNotNull())
        if stored:
            return rows.select(*columns)
        return feeds.winners(rows, feeds.IMPRESSIONS, list(columns), ("request_timestamp", identity.TOKEN_SET))

    @cached_property
    def exposures_with_source(self) -> DataFrame:
        return self.exposures(*identity.EXPOSURE_COLUMNS, "match_source")

    @cached_property
    def member_exposures(self) -> DataFrame:
        return self.exposures(*identity.EXPOSURE_COLUMNS)

    @cached_property
    def touch_exposures(self) -> DataFrame:
        """Exposures with just what attribution reads (no site or platform)."""
        return self.exposures(*self._touch_columns)

    @property
    def _touch_columns(self) -> list[str]:
        return ["exposure_timestamp", "member_token", *attribution.touch_payload(self.credit_columns)]

    def stored_touches(self, *more: str) -> DataFrame:
        """``touch_exposures`` and ``more`` columns, written once for a report that reads them beside the attribution."""
        self.touch_exposures = materialize(self.exposures(*dict.fromkeys([*self._touch_columns, *more])))
        return self.touch_exposures

    # -- attribution and reports --------------------------------------------
    @cached_property
    def credited_lines(self) -> DataFrame:
        """Credited lines, for a job that reads them once."""
        stored = vars(self).get("touch_exposures")
        touches = self._buyers_touches() if stored is None else stored
        credited = attribution.attributed_conversions(
            self.silver("purchases"), touches, lookback_days=self.lookback_days,
            cell_rows=self.cell_rows, columns=self.credit_columns)
        return self._with_ids(credited) if stored is None else credited

    def _buyers_touches(self) -> DataFrame:
        """Touches with short ids; from stored tables, just those of members who bought, as finding these is cheap then."""
        if not {"impressions", "purchases"} <= self._silver_override.keys():
            return self._short_exposures(*self._touch_columns)
        found = identity.waterfall(self.silver("impressions"), self.resolution_map).select(identity.TOKEN_SET, "member_token")
        own = [{"exposure_timestamp": "request_timestamp"}.get(c, c) for c in self._touch_columns if c != "member_token"]
        return identity.exposures_of(attribution.buyers(self.silver("purchases")), self.short_impressions(*own, identity.TOKEN_SET),
                                     found, self._touch_columns)

    @cached_property
    def attributed_conversions(self) -> DataFrame:
        """Credited lines, written once: most reports read them in two branches."""
        return materialize(self.credited_lines)

    def tested_tables(self) -> dict[str, DataFrame]:
        """Every bronze and silver table by name, as the data tests take them."""
        return {f"{layer}_{n}": make(n) for layer, make in (("bronze", self.bronze), ("silver", self.silver)) for n in self.raw}

    @cached_property
    def unattributed_sales(self) -> DataFrame:
        return reporting.unattributed_sales(self.silver("purchases"), self.attributed_conversions)

    @cached_property
    def campaign_performance_summary(self) -> DataFrame:
        return reporting.campaign_performance_summary(self.attributed_conversions,
                                                      self.unattributed_sales)
