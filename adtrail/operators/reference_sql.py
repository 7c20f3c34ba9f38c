"""Reference SQL for the reports, as plain DuckDB SQL over the raw feeds.

Each constant is a complete query over views named after the raw feeds
(``impressions``, ``cookie_proxy``, ``ttd_match``, ``device_match``,
``member_proxy``, ``purchases``).  They state each result the simple way:
attribution pairs every line with every candidate exposure and ranks them,
ratios use integer arithmetic.  Tests run them on small tables and compare
with the Spark jobs, which compute the same results without pairing rows.
"""

from __future__ import annotations

import re

NULL_KEY = "'_dbt_utils_surrogate_key_null_'"


def _key(*cols: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce({c}, {NULL_KEY})" for c in cols) + "))"


def _ts(col: str) -> str:
    # Wall-clock time: a trailing zone suffix is dropped, never applied.
    return f"cast(regexp_replace({col}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp)"


def _money(col: str) -> str:
    return f"cast(case when {col} in ('NaN', '') then '0' else {col} end as decimal(10,2))"


def _ratio(num_units: str, den: str, scale: int) -> str:
    """round(num_units / den / 10^scale), halves away from zero, as decimal(10,scale)."""
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    q = f"(sign({num_units}) * ((2 * abs({num_units}) + ({den})) // (2 * ({den}))))"
    return (f"case when ({den}) = 0 or ({num_units}) is null then null else "
            f"cast(cast({q} as decimal(38,0)) * cast({unit} as decimal(10,{scale})) "
            f"as decimal(10,{scale})) end")


def _asc(cols: str) -> str:
    return ", ".join(f"{c} asc nulls last" for c in cols.split())


_CTES = {
    "typed_impressions": f"""
select {_key('req_time', 'cookie_token', 'ttd_id_token', 'device_id_token')} as impression_id,
  {_ts('req_time')} as request_timestamp, campaignid as campaign_id, partnerid as partner_id,
  creative as creative_id, sitename as site_name, platform, sourcefile as source_file,
  adgroupid as ad_group_id, devicetype as device_type, cookie_token, ttd_id_token, device_id_token,
  case when has_cookie = '1' then 1 else 0 end as has_cookie,
  case when has_ttd_id = '1' then 1 else 0 end as has_ttd_id,
  case when has_device_id = '1' then 1 else 0 end as has_device_id,
  {_ts('ingested_at')} as ingested_at, file_source_name
from impressions""",
    "bronze_impressions": f"""
select *, row_number() over (partition by request_timestamp, cookie_token, ttd_id_token,
  device_id_token order by {_asc('ingested_at impression_id campaign_id partner_id creative_id site_name platform source_file ad_group_id device_type has_cookie has_ttd_id has_device_id file_source_name')}) as impression_occurrence_rank
from typed_impressions""",
    "silver_impressions": """
select impression_id, request_timestamp, campaign_id, partner_id, creative_id, site_name, platform,
  source_file, ad_group_id, device_type, cookie_token, ttd_id_token, device_id_token, has_cookie,
  has_ttd_id, has_device_id
from bronze_impressions where impression_occurrence_rank = 1""",
    "bronze_cookie_proxy": f"""
select cookie_token, proxy_token, {_ts('first_seen_req_time')} as first_seen_timestamp,
  {_ts('last_seen_req_time')} as last_seen_timestamp, cast(observed_rows as int) as observed_rows,
  cast(observed_days as int) as observed_days, {_ts('ingested_at')} as ingested_at, file_source_name,
  row_number() over (partition by cookie_token order by {_ts('last_seen_req_time')} desc nulls first,
    cast(observed_rows as int) desc nulls first, {_ts('ingested_at')} asc nulls last,
    proxy_token asc nulls last, {_ts('first_seen_req_time')} asc nulls last,
    cast(observed_days as int) asc nulls last, file_source_name asc nulls last) as cookie_occurrence_rank
from cookie_proxy""",
    "silver_cookie_proxy": """
select cookie_token, proxy_token, first_seen_timestamp, last_seen_timestamp, observed_rows,
  observed_days from bronze_cookie_proxy where cookie_occurrence_rank = 1""",
    "bronze_ttd_match": f"""
select ttd_id_token, proxy_token, {_ts('ingested_at')} as ingested_at, file_source_name,
  row_number() over (partition by ttd_id_token order by {_ts('ingested_at')} asc nulls last,
    proxy_token asc nulls last, file_source_name asc nulls last) as ttd_occurrence_rank
from ttd_match""",
    "silver_ttd_match": """
select ttd_id_token, proxy_token from bronze_ttd_match where ttd_occurrence_rank = 1""",
    "bronze_device_match": f"""
select device_id_token, proxy_token, {_ts('ingested_at')} as ingested_at, file_source_name,
  row_number() over (partition by device_id_token order by {_ts('ingested_at')} asc nulls last,
    proxy_token asc nulls last, file_source_name asc nulls last) as device_occurrence_rank
from device_match""",
    "silver_device_match": """
select device_id_token, proxy_token from bronze_device_match where device_occurrence_rank = 1""",
    "bronze_member_proxy": f"""
select {_key('proxy_token', 'member_token')} as member_proxy_id, proxy_token, member_token,
  {_ts('ingested_at')} as ingested_at, file_source_name
from member_proxy""",
    "silver_member_proxy": "select proxy_token, member_token from bronze_member_proxy",
    "typed_purchases": f"""
select {_key('transaction_token', 'line_item_number')} as purchase_line_item_id,
  cast(transaction_date as date) as transaction_date, {_ts('item_scan_timestamp')} as item_scan_timestamp,
  transaction_token, cast(line_item_number as int) as line_item_number, cast(store_id as int) as store_id,
  channel_type, product_token, cast(total_basket_quantity as decimal(38,18)) as total_basket_quantity,
  cast(total_sales_amount as decimal(10,2)) as total_sales_amount,
  {_money('total_discount_amount')} as total_discount_amount,
  {_money('total_markdown_amount')} as total_markdown_amount, member_token,
  {_ts('ingested_at')} as ingested_at, file_source_name
from purchases""",
    "bronze_purchases": f"""
select *, row_number() over (partition by transaction_token, line_item_number
  order by item_scan_timestamp desc nulls first, {_asc('ingested_at purchase_line_item_id transaction_date store_id channel_type product_token total_basket_quantity total_sales_amount total_discount_amount total_markdown_amount member_token file_source_name')}) as purchase_occurrence_rank
from typed_purchases""",
    "silver_purchases": """
select purchase_line_item_id, transaction_date, item_scan_timestamp, transaction_token,
  line_item_number, store_id, channel_type, product_token, total_basket_quantity, total_sales_amount,
  total_discount_amount, total_markdown_amount, member_token
from bronze_purchases where purchase_occurrence_rank = 1""",
    "token_union": """
select cookie_token as token_identifier, 'cookie' as token_type, proxy_token from silver_cookie_proxy
union
select ttd_id_token, 'ttd', proxy_token from silver_ttd_match
union
select device_id_token, 'device', proxy_token from silver_device_match""",
    "identity_map": """
select token_identifier, token_type, proxy_token,
  unnest(coalesce(members[proxy_token], [null::varchar])) as member_token
from token_union, (select map_from_entries(list((proxy_token, found))) as members from (
  select proxy_token, list(member_token) as found from silver_member_proxy
  where proxy_token is not null group by proxy_token))""",
    "known_members": """
select token_type || ':' || token_identifier as token, list(member_token) as members
from identity_map where token_identifier is not null group by 1""",
    "exposures_with_source": """
with stacked as (
  select impression_id, 1 as place, 'cookie:' || cookie_token as token from silver_impressions
  union all select impression_id, 2, 'ttd:' || ttd_id_token from silver_impressions
  union all select impression_id, 3, 'device:' || device_id_token from silver_impressions),
found as (
  select impression_id, map_from_entries(list((place, members))) as by_place
  from stacked join known_members using (token) group by impression_id),
spread as (
  select impression_id, by_place, unnest(coalesce(by_place[1], [null::varchar])) as first from found),
spread2 as (
  select *, unnest(coalesce(by_place[2], [null::varchar])) as second from spread),
spread3 as (
  select *, unnest(coalesce(by_place[3], [null::varchar])) as third from spread2)
select impression_id, request_timestamp as exposure_timestamp, campaign_id, partner_id, creative_id, site_name,
  platform, coalesce(first, second, third) as member_token,
  case when first is not null then 'cookie' when second is not null then 'ttd' else 'device' end as match_source
from spread3 join silver_impressions using (impression_id)
where coalesce(first, second, third) is not null""",
    "member_exposures": """
select impression_id, exposure_timestamp, campaign_id, partner_id, creative_id, site_name, platform,
  member_token from exposures_with_source""",
    "candidate_pairs": """
select p.*, e.* exclude (member_token, site_name, platform)
from silver_purchases p join member_exposures e using (member_token)
where date_diff('microsecond', e.exposure_timestamp, p.item_scan_timestamp) between 0 and 14 * 86400000000""",
    "attributed_conversions": """
select purchase_line_item_id, any_value(transaction_token) as transaction_token,
  any_value(item_scan_timestamp) as item_scan_timestamp, any_value(product_token) as product_token,
  any_value(total_sales_amount) as total_sales_amount, any_value(member_token) as member_token,
  best.i as impression_id, best.t as exposure_timestamp, best.c as campaign_id, best.p as partner_id,
  best.r as creative_id, any_value(item_scan_timestamp) - best.t as touch_latency
from candidate_pairs join (
  select purchase_line_item_id, arg_max(
    {'t': exposure_timestamp, 'i': impression_id, 'c': campaign_id, 'p': partner_id, 'r': creative_id},
    {'t': exposure_timestamp, 'i': coalesce(impression_id, ''), 'c': coalesce(campaign_id::varchar, ''),
     'p': coalesce(partner_id::varchar, ''), 'r': coalesce(creative_id::varchar, '')}) as best
  from candidate_pairs group by purchase_line_item_id) using (purchase_line_item_id)
group by purchase_line_item_id, best""",
    "unattributed_sales": """
select p.purchase_line_item_id, p.transaction_token, p.total_sales_amount, p.member_token
from silver_purchases p
where p.purchase_line_item_id not in (select purchase_line_item_id from attributed_conversions)""",
    "cohort_totals": """
select if(a.purchase_line_item_id is null, 'Non-Exposed Cohort', 'Exposed Cohort') as consumer_segment,
  count(distinct p.member_token) as total_customers, count(distinct p.transaction_token) as total_orders,
  sum(p.total_sales_amount) as total_revenue
from silver_purchases p left join attributed_conversions a using (purchase_line_item_id) group by all""",
}

# Order in which the views depend on each other.
_ORDER = list(_CTES)


def _with(*needed: str) -> str:
    """A WITH clause holding ``needed`` and everything before them."""
    last = max(_ORDER.index(n) for n in needed)
    parts = [f"{name} as ({_CTES[name].strip()})" for name in _ORDER[:last + 1]]
    return "with " + ",\n".join(parts) + "\n"


def _select_all(view: str) -> str:
    return _with(view) + f"select * from {view}"


BRONZE_IMPRESSIONS_SQL = _select_all("bronze_impressions")
BRONZE_COOKIE_PROXY_SQL = _select_all("bronze_cookie_proxy")
BRONZE_TTD_MATCH_SQL = _select_all("bronze_ttd_match")
BRONZE_DEVICE_MATCH_SQL = _select_all("bronze_device_match")
BRONZE_MEMBER_PROXY_SQL = _select_all("bronze_member_proxy")
BRONZE_PURCHASES_SQL = _select_all("bronze_purchases")
SILVER_IMPRESSIONS_SQL = _select_all("silver_impressions")
SILVER_COOKIE_PROXY_SQL = _select_all("silver_cookie_proxy")
SILVER_TTD_MATCH_SQL = _select_all("silver_ttd_match")
SILVER_DEVICE_MATCH_SQL = _select_all("silver_device_match")
SILVER_MEMBER_PROXY_SQL = _select_all("silver_member_proxy")
SILVER_PURCHASES_SQL = _select_all("silver_purchases")
TOKEN_UNION_SQL = _select_all("token_union")
IDENTITY_MAP_SQL = _select_all("identity_map")
MEMBER_EXPOSURES_SQL = _select_all("member_exposures")
ATTRIBUTED_CONVERSIONS_SQL = _select_all("attributed_conversions")
UNATTRIBUTED_SALES_SQL = _select_all("unattributed_sales")
COHORT_TOTALS_SQL = _select_all("cohort_totals")

CAMPAIGN_PERFORMANCE_SUMMARY_SQL = _with("cohort_totals") + f"""
select consumer_segment, total_customers, total_orders, total_revenue,
  {_ratio('cast(total_revenue * 100 as hugeint)', 'total_orders', 2)} as average_order_value,
  {_ratio('total_orders * 1000', 'total_customers', 3)} as purchase_frequency,
  {_ratio('cast(total_revenue * 100 as hugeint)', 'total_customers', 2)} as revenue_per_customer
from cohort_totals"""

MEMBER_UNIVERSE_SQL = _with("silver_member_proxy") + \
    "select distinct member_token from silver_member_proxy"

_COUNTS = """
select '{feed}' as source_table, sum(is_bronze) as bronze_row_count, sum(1 - is_bronze) as silver_row_count,
  sum(is_bronze * (place > 1)::int) as flagged_duplicate_count
from (select 1 as is_bronze, {rank} as place from bronze_{feed} union all select 0, 0 from silver_{feed})"""
_RANKS = {"impressions": "impression_occurrence_rank", "cookie_proxy": "cookie_occurrence_rank",
          "ttd_match": "ttd_occurrence_rank", "device_match": "device_occurrence_rank",
          "purchases": "purchase_occurrence_rank"}
_LAYER_COUNTS = "\nunion all".join(_COUNTS.format(feed=f, rank=r) for f, r in _RANKS.items())

LAYER_ROW_COUNTS_SQL = _with("silver_purchases") + _LAYER_COUNTS

DATA_QUALITY_DIAGNOSTICS_SQL = _with("silver_purchases") + f"""
, counts as ({_LAYER_COUNTS})
select source_table, bronze_row_count, silver_row_count,
  bronze_row_count - silver_row_count as total_rows_removed, flagged_duplicate_count,
  {_ratio('flagged_duplicate_count * 10000', 'bronze_row_count', 2)} as duplicate_volume_percentage
from counts"""
DATA_QUALITY_DIAGNOSTICS_SQL = DATA_QUALITY_DIAGNOSTICS_SQL.replace("\n, counts as", ",\ncounts as")

IMPRESSIONS_HIGH_WATER_MARK_SQL = _with("typed_impressions") + """
select max(ingested_at) as high_water_mark, count(distinct ingested_at) as loads
from typed_impressions"""

LOOKBACK_TOUCH_COUNTS_SQL = _with("candidate_pairs") + """
select purchase_line_item_id, member_token, count(*) as candidate_touches,
  max(exposure_timestamp) as latest_exposure_timestamp,
  min(exposure_timestamp) as earliest_exposure_timestamp
from candidate_pairs group by purchase_line_item_id, member_token"""

ATTRIBUTION_MODEL_COMPARISON_SQL = _with("candidate_pairs") + """
select campaign_id, count(distinct purchase_line_item_id) as touched_lines,
  sum(amount * (last_place = 1)::int)::decimal(20,2) as last_touch_revenue,
  sum(amount * (first_place = 1)::int)::decimal(20,2) as first_touch_revenue,
  sum(amount::double / touches) as linear_revenue
from (
  select campaign_id, purchase_line_item_id, coalesce(total_sales_amount, 0) as amount,
    count(*) over (partition by purchase_line_item_id) as touches,
    row_number() over (partition by purchase_line_item_id order by exposure_timestamp desc, impression_id desc) as last_place,
    row_number() over (partition by purchase_line_item_id order by exposure_timestamp, impression_id desc) as first_place
  from (select distinct on (purchase_line_item_id, impression_id) * from candidate_pairs))
group by campaign_id"""

TIED_LAST_TOUCHES_SQL = _with("candidate_pairs") + """
, latest as (
  select purchase_line_item_id, max(exposure_timestamp) as t from candidate_pairs
  group by purchase_line_item_id)
select c.purchase_line_item_id, l.t as exposure_timestamp,
  count(distinct c.impression_id) as tied_impressions, max(c.impression_id) as credited_impression_id
from candidate_pairs c join latest l
  on c.purchase_line_item_id = l.purchase_line_item_id and c.exposure_timestamp = l.t
group by c.purchase_line_item_id, l.t
having count(distinct c.impression_id) > 1""".replace("\n, latest as", ",\nlatest as", 1)

STALE_EXPOSURE_LINES_SQL = _with("attributed_conversions") + """
select p.purchase_line_item_id, p.member_token, p.total_sales_amount,
  max(e.exposure_timestamp) as last_exposure_timestamp,
  p.item_scan_timestamp - max(e.exposure_timestamp) as gap
from silver_purchases p join member_exposures e
  on p.member_token = e.member_token and e.exposure_timestamp <= p.item_scan_timestamp
where p.purchase_line_item_id not in (select purchase_line_item_id from attributed_conversions)
group by p.purchase_line_item_id, p.member_token, p.total_sales_amount, p.item_scan_timestamp"""

LOOKBACK_WINDOW_SENSITIVITY_SQL = _with("member_exposures") + """
, windows as (select unnest([1, 3, 7, 14, 28]) as lookback_days),
hits as (
  select distinct w.lookback_days, p.purchase_line_item_id, p.member_token, p.total_sales_amount
  from windows w, silver_purchases p join member_exposures e on p.member_token = e.member_token
  where e.exposure_timestamp <= p.item_scan_timestamp
    and e.exposure_timestamp >= p.item_scan_timestamp - w.lookback_days * interval 1 day)
select w.lookback_days, count(h.purchase_line_item_id) as attributed_lines,
  count(distinct h.member_token) as attributed_customers, sum(h.total_sales_amount) as attributed_revenue
from windows w left join hits h on w.lookback_days = h.lookback_days
group by w.lookback_days""".replace("\n, windows as", ",\nwindows as", 1)

ATTRIBUTED_SALES_BY_CAMPAIGN_SQL = _with("attributed_conversions") + """
select campaign_id, count(*) as attributed_lines, count(distinct transaction_token) as attributed_orders,
  count(distinct member_token) as attributed_customers, sum(total_sales_amount) as attributed_revenue,
  count(distinct impression_id) as credited_impressions
from attributed_conversions group by campaign_id"""

ATTRIBUTED_SALES_BY_SITE_SQL = _with("attributed_conversions") + """
select i.site_name, i.platform, count(*) as attributed_lines,
  count(distinct a.transaction_token) as attributed_orders,
  count(distinct a.member_token) as attributed_customers, sum(a.total_sales_amount) as attributed_revenue
from attributed_conversions a left join silver_impressions i on a.impression_id = i.impression_id
group by i.site_name, i.platform"""

TOUCH_LATENCY_HISTOGRAM_SQL = _with("attributed_conversions") + """
select campaign_id, cast(extract(day from touch_latency) as int) as latency_day,
  count(*) as attributed_lines, sum(total_sales_amount) as attributed_revenue
from attributed_conversions group by 1, 2"""

BASKET_SUMMARY_SQL = _with("attributed_conversions") + """
select p.transaction_token, count(*) as lines, sum(p.total_sales_amount) as revenue,
  count(a.purchase_line_item_id) as attributed_lines, sum(a.total_sales_amount) as attributed_revenue,
  count(distinct p.member_token) as members, count(distinct a.campaign_id) as campaigns,
  min(p.item_scan_timestamp) as first_scan, max(p.item_scan_timestamp) as last_scan
from silver_purchases p left join attributed_conversions a
  on p.purchase_line_item_id = a.purchase_line_item_id
group by p.transaction_token"""

MEMBER_EXPOSURE_RECENCY_SQL = _with("member_exposures") + """
select member_token, count(distinct impression_id) as impressions,
  count(distinct campaign_id) as campaigns, count(distinct site_name) as sites,
  min(exposure_timestamp) as first_exposure, max(exposure_timestamp) as last_exposure
from member_exposures group by member_token"""

EXPOSURES_BY_MATCH_SOURCE_SQL = _with("exposures_with_source") + """
select s.match_source, count(e.impression_id) as exposure_rows,
  count(distinct e.impression_id) as impressions, count(distinct e.member_token) as members
from (select unnest(['cookie', 'ttd', 'device']) as match_source) s
left join exposures_with_source e on e.match_source = s.match_source
group by s.match_source"""

HOUSEHOLD_SIZES_SQL = _with("silver_member_proxy") + """
select members_per_proxy, count(*) as proxies from (
  select proxy_token, count(distinct member_token) as members_per_proxy
  from silver_member_proxy where proxy_token is not null group by proxy_token) x
group by members_per_proxy"""

CAMPAIGN_REACH_FREQUENCY_SQL = _with("member_exposures") + f"""
, per_member as (
  select campaign_id, member_token, count(distinct impression_id) as seen
  from member_exposures group by campaign_id, member_token)
select m.campaign_id, count(*) as reached_members, i.impressions, sum(seen) as member_impressions,
  {_ratio('sum(seen) * 1000', 'count(*)', 3)} as avg_frequency, max(seen) as max_frequency
from per_member m join (select campaign_id, count(distinct impression_id) as impressions
  from member_exposures group by campaign_id) i on m.campaign_id is not distinct from i.campaign_id
group by m.campaign_id, i.impressions""".replace("\n, per_member as", ",\nper_member as", 1)

DAILY_ATTRIBUTED_REVENUE_SQL = _with("attributed_conversions") + f"""
, days as (
  select cast(p.item_scan_timestamp as date) as scan_date, count(*) as lines,
    sum(p.total_sales_amount) as revenue, count(a.purchase_line_item_id) as attributed_lines,
    sum(a.total_sales_amount) as attributed_revenue
  from silver_purchases p left join attributed_conversions a
    on p.purchase_line_item_id = a.purchase_line_item_id
  where p.item_scan_timestamp is not null group by 1)
select scan_date, lines, revenue, attributed_lines, attributed_revenue,
  {_ratio('attributed_lines * 10000', 'lines', 4)} as attributed_share
from days""".replace("\n, days as", ",\ndays as", 1)

CHECK_NOT_NULL_SQL = "select * from purchases where item_scan_timestamp is null"
CHECK_UNIQUE_SQL = """
select cookie_token as unique_field, count(*) as n_records from cookie_proxy
where cookie_token is not null group by cookie_token having count(*) > 1"""

ATTRIBUTED_REVENUE_BY_MATCH_SOURCE_SQL = _with("attributed_conversions") + """
, best as (
  select impression_id, member_token,
    min(case match_source when 'cookie' then 0 when 'ttd' then 1 else 2 end) as r
  from exposures_with_source group by impression_id, member_token),
lines as (
  select case b.r when 0 then 'cookie' when 1 then 'ttd' else 'device' end as match_source,
    a.member_token, a.total_sales_amount
  from attributed_conversions a join best b
    on a.impression_id = b.impression_id and a.member_token = b.member_token)
select s.match_source, count(l.member_token) as attributed_lines,
  count(distinct l.member_token) as attributed_customers, sum(l.total_sales_amount) as attributed_revenue
from (select unnest(['cookie', 'ttd', 'device']) as match_source) s
left join lines l on l.match_source = s.match_source group by s.match_source""".replace(
    "\n, best as", ",\nbest as", 1)


def _then(sql: str) -> str:
    """Extra CTEs after a ``_with`` clause: turn a leading ', name as' into a proper list."""
    return sql.replace("\n, ", ",\n", 1)


TOP_CAMPAIGNS_BY_ATTRIBUTED_REVENUE_SQL = _with("attributed_conversions") + """
select cast(row_number() over (order by attributed_revenue desc, campaign_id) as int) as revenue_rank,
  campaign_id, attributed_revenue, attributed_lines from (
  select campaign_id, coalesce(sum(total_sales_amount), 0) as attributed_revenue,
    count(*) as attributed_lines
  from attributed_conversions where campaign_id is not null group by campaign_id) x
qualify revenue_rank <= 10"""

TOP_PRODUCTS_BY_ATTRIBUTED_REVENUE_SQL = _with("attributed_conversions") + """
select cast(row_number() over (order by attributed_revenue desc, product_token) as int) as revenue_rank,
  product_token, attributed_revenue, attributed_lines, credited_campaigns from (
  select product_token, coalesce(sum(total_sales_amount), 0) as attributed_revenue,
    count(*) as attributed_lines, count(distinct campaign_id) as credited_campaigns
  from attributed_conversions where product_token is not null group by product_token) x
qualify revenue_rank <= 20"""


def _cohort_split_sql(dim_sql: str, dim_name: str) -> str:
    return _then(_with("attributed_conversions") + f"""
, tagged as (
  select {dim_sql} as {dim_name}, p.transaction_token, p.total_sales_amount, p.member_token,
    case when a.purchase_line_item_id is not null then 'Exposed Cohort'
         else 'Non-Exposed Cohort' end as consumer_segment
  from silver_purchases p left join attributed_conversions a
    on p.purchase_line_item_id = a.purchase_line_item_id),
grid as (
  select d.{dim_name}, s.consumer_segment
  from (select distinct {dim_name} from tagged) d,
       (select unnest(['Exposed Cohort', 'Non-Exposed Cohort']) as consumer_segment) s),
figures as (
  select g.{dim_name}, g.consumer_segment, count(distinct t.member_token) as total_customers,
    count(distinct t.transaction_token) as total_orders, sum(t.total_sales_amount) as total_revenue
  from grid g left join tagged t on g.{dim_name} is not distinct from t.{dim_name}
    and g.consumer_segment = t.consumer_segment
  group by g.{dim_name}, g.consumer_segment)
select {dim_name}, consumer_segment, total_customers, total_orders, total_revenue,
  {_ratio('cast(total_revenue * 100 as hugeint)', 'total_orders', 2)} as average_order_value,
  {_ratio('total_orders * 1000', 'total_customers', 3)} as purchase_frequency,
  {_ratio('cast(total_revenue * 100 as hugeint)', 'total_customers', 2)} as revenue_per_customer
from figures""")


COHORT_SUMMARY_BY_CHANNEL_SQL = _cohort_split_sql("upper(trim(p.channel_type, ' '))", "channel")
COHORT_SUMMARY_BY_MONTH_SQL = _cohort_split_sql(
    "cast(date_trunc('month', p.item_scan_timestamp) as date)", "scan_month")

MEMBER_PURCHASE_SUMMARY_SQL = _then(_with("attributed_conversions") + """
, seen as (select member_token, count(distinct impression_id) as exposures
           from member_exposures group by member_token)
select p.member_token, count(distinct p.transaction_token) as orders, count(*) as lines,
  sum(p.total_sales_amount) as revenue, count(a.purchase_line_item_id) as attributed_lines,
  sum(a.total_sales_amount) as attributed_revenue, coalesce(max(s.exposures), 0) as exposures,
  min(p.item_scan_timestamp) as first_scan, max(p.item_scan_timestamp) as last_scan
from silver_purchases p
left join attributed_conversions a on p.purchase_line_item_id = a.purchase_line_item_id
left join seen s on p.member_token = s.member_token
where p.member_token is not null group by p.member_token""")

EXPOSURE_FREQUENCY_CONVERSION_SQL = _then(_with("attributed_conversions") + f"""
, seen as (
  select e.member_token, count(distinct e.impression_id) as n,
    max(case when c.member_token is not null then 1 else 0 end) as conv
  from member_exposures e
  left join (select distinct member_token from attributed_conversions) c
    on e.member_token = c.member_token
  group by e.member_token),
bucketed as (
  select case when n = 1 then '1' when n <= 3 then '2-3' when n <= 7 then '4-7'
              when n <= 15 then '8-15' else '16+' end as frequency_bucket, conv from seen),
counts as (
  select b.frequency_bucket, count(x.conv) as members, coalesce(sum(x.conv), 0) as converting_members
  from (select unnest(['1', '2-3', '4-7', '8-15', '16+']) as frequency_bucket) b
  left join bucketed x on x.frequency_bucket = b.frequency_bucket group by b.frequency_bucket)
select frequency_bucket, members, cast(converting_members as bigint) as converting_members,
  {_ratio('converting_members * 10000', 'members', 4)} as conversion_rate
from counts""")

ORPHAN_IDENTITY_TOKENS_SQL = _then(_with("silver_device_match") + f"""
, maps as (
  select 'cookie' as token_type, cookie_token as tok from silver_cookie_proxy
  union select 'ttd', ttd_id_token from silver_ttd_match
  union select 'device', device_id_token from silver_device_match),
seen as (
  select 'cookie' as token_type, cookie_token as tok from silver_impressions
  union select 'ttd', ttd_id_token from silver_impressions
  union select 'device', device_id_token from silver_impressions),
counts as (
  select m.token_type, count(*) as map_tokens, count(s.tok) as seen_tokens
  from maps m left join seen s on m.token_type = s.token_type and m.tok = s.tok
  where m.tok is not null group by m.token_type)
select t.token_type, coalesce(map_tokens, 0) as map_tokens, coalesce(seen_tokens, 0) as seen_tokens,
  coalesce(map_tokens, 0) - coalesce(seen_tokens, 0) as unseen_tokens,
  {_ratio('(map_tokens - seen_tokens) * 10000', 'map_tokens', 4)} as unseen_share
from (select unnest(['cookie', 'ttd', 'device']) as token_type) t
left join counts c on c.token_type = t.token_type""")

TOKEN_MAPPING_CONFLICTS_SQL = _then(_with("silver_device_match") + """
, raw as (
  select 'cookie' as token_type, cookie_token as tok, proxy_token from cookie_proxy
  union all select 'ttd', ttd_id_token, proxy_token from ttd_match
  union all select 'device', device_id_token, proxy_token from device_match),
kept as (
  select 'cookie' as token_type, cookie_token as tok, proxy_token from silver_cookie_proxy
  union all select 'ttd', ttd_id_token, proxy_token from silver_ttd_match
  union all select 'device', device_id_token, proxy_token from silver_device_match)
select r.token_type, r.tok as token_identifier, count(distinct r.proxy_token) as distinct_proxies,
  count(*) as raw_rows, max(k.proxy_token) as kept_proxy
from raw r left join kept k on r.token_type = k.token_type and r.tok = k.tok
where r.tok is not null group by r.token_type, r.tok having count(distinct r.proxy_token) > 1""")

CROSS_DEVICE_REACH_SQL = _then(_with("exposures_with_source") + """
, sets as (
  select member_token, concat_ws('+',
    case when bool_or(match_source = 'cookie') then 'cookie' end,
    case when bool_or(match_source = 'ttd') then 'ttd' end,
    case when bool_or(match_source = 'device') then 'device' end) as source_set
  from exposures_with_source group by member_token)
select s.source_set, count(distinct s.member_token) as members,
  count(distinct e.impression_id) as impressions
from sets s join exposures_with_source e on s.member_token = e.member_token
group by s.source_set""")

UNRESOLVED_IMPRESSIONS_SQL = _then(_with("member_exposures") + """
, open as (
  select * from silver_impressions
  where impression_id not in (select impression_id from member_exposures)),
reasons as (
  select impression_id,
    case when cookie_token is null and ttd_id_token is null and device_id_token is null
           then 'no_token'
         when not exists (select 1 from identity_map m where m.token_type = 'cookie'
                            and m.token_identifier = o.cookie_token)
          and not exists (select 1 from identity_map m where m.token_type = 'ttd'
                            and m.token_identifier = o.ttd_id_token)
          and not exists (select 1 from identity_map m where m.token_type = 'device'
                            and m.token_identifier = o.device_id_token)
           then 'unknown_token'
         else 'no_member' end as reason
  from open o)
select r.reason, count(x.impression_id) as impressions
from (select unnest(['no_token', 'unknown_token', 'no_member']) as reason) r
left join reasons x on x.reason = r.reason group by r.reason""")

FLAG_VALUE_AUDIT_SQL = """
with flags as (
  select 'has_cookie' as flag_column, has_cookie as raw_value, cookie_token is not null as present
  from impressions
  union all select 'has_ttd_id', has_ttd_id, ttd_id_token is not null from impressions
  union all select 'has_device_id', has_device_id, device_id_token is not null from impressions)
select flag_column, raw_value, case when raw_value = '1' then 1 else 0 end as typed_value,
  count(*) as row_count, count(*) filter (where present) as token_present_rows
from flags group by flag_column, raw_value"""

PURCHASE_AMOUNT_AUDIT_SQL = f"""
with amounts as (
  select 'total_discount_amount' as amount_column, total_discount_amount as raw from purchases
  union all select 'total_markdown_amount', total_markdown_amount from purchases),
typed as (
  select amount_column,
    case when raw is null then 'null' when raw = 'NaN' then 'nan' when raw = '' then 'empty'
         else 'number' end as outcome, {_money('raw')} as v
  from amounts),
grid as (
  select c.amount_column, o.outcome
  from (select unnest(['total_discount_amount', 'total_markdown_amount']) as amount_column) c,
       (select unnest(['null', 'nan', 'empty', 'number']) as outcome) o)
select g.amount_column, g.outcome, count(t.outcome) as row_count,
  case when g.outcome = 'null' then null else coalesce(sum(t.v), 0) end as typed_sum
from grid g left join typed t on g.amount_column = t.amount_column and g.outcome = t.outcome
group by g.amount_column, g.outcome"""

PURCHASE_LINE_KEY_CONFLICTS_SQL = _then(_with("bronze_purchases") + """
, texts as (
  select transaction_token, cast(line_item_number as int) as line_item_number,
    count(distinct coalesce(line_item_number, chr(0))) as raw_texts
  from purchases group by 1, 2),
lines as (
  select transaction_token, line_item_number, count(distinct purchase_line_item_id) as distinct_ids,
    count(*) as raw_rows,
    max(purchase_line_item_id) filter (where purchase_occurrence_rank = 1) as kept_id
  from bronze_purchases group by transaction_token, line_item_number
  having count(distinct purchase_line_item_id) > 1)
select l.transaction_token, l.line_item_number, t.raw_texts, l.distinct_ids, l.raw_rows, l.kept_id
from lines l join texts t on l.transaction_token is not distinct from t.transaction_token
  and l.line_item_number is not distinct from t.line_item_number""")

RESCANNED_PURCHASE_LINES_SQL = _with("bronze_purchases") + """
select transaction_token, line_item_number, count(*) as raw_rows,
  count(distinct item_scan_timestamp) as distinct_scans,
  bool_or(item_scan_timestamp is null) as has_null_scan,
  min(item_scan_timestamp) as first_scan, max(item_scan_timestamp) as last_scan,
  count(distinct coalesce(cast(total_sales_amount as varchar), chr(0))) > 1 as amount_changed,
  max(total_sales_amount) filter (where purchase_occurrence_rank = 1) as kept_amount
from bronze_purchases group by transaction_token, line_item_number having count(*) > 1"""

FEED_FRESHNESS_SQL = "\nunion all\n".join(
    f"""select '{feed}' as feed, count(*) as row_count, count(distinct ingested_at) as loads,
  max({_ts('ingested_at')}) as latest_load,
  {f'max({_ts(event)})' if event else 'cast(null as timestamp)'} as latest_event
from {feed}"""
    for feed, event in (("impressions", "req_time"), ("cookie_proxy", "last_seen_req_time"),
                        ("ttd_match", None), ("device_match", None), ("member_proxy", None),
                        ("purchases", "item_scan_timestamp")))

LATE_IMPRESSION_ARRIVALS_SQL = _with("typed_impressions") + """
select ingested_at, count(*) as rows,
  count(*) filter (where request_timestamp < ingested_at - interval 48 hour) as late_rows,
  min(request_timestamp) as min_request_timestamp, max(request_timestamp) as max_request_timestamp
from typed_impressions group by ingested_at"""

IMPRESSION_RELOAD_COPIES_SQL = _then(_with("typed_impressions") + """
, per_load as (
  select file_source_name, ingested_at, count(*) as n from typed_impressions
  group by file_source_name, ingested_at)
select file_source_name, count(*) as loads, min(ingested_at) as first_load,
  max(ingested_at) as last_load, arg_min(n, ingested_at) as first_load_rows,
  sum(n) - arg_min(n, ingested_at) as repeated_rows
from per_load group by file_source_name having count(*) > 1""")

RUN_DATA_TESTS_SQL = _with("silver_purchases") + "\nunion all\n".join(
    f"""select '{table}' as table_name, '{column}' as column_name, '{test}' as test,
  {('(select count(*) from ' + table + ' where ' + column + ' is null)') if test == 'not_null' else
   ('(select count(*) from (select ' + column + ' from ' + table + ' where ' + column +
    ' is not null group by ' + column + ' having count(*) > 1) d)')} as failures,
  case when {('(select count(*) from ' + table + ' where ' + column + ' is null)') if test == 'not_null' else
   ('(select count(*) from (select ' + column + ' from ' + table + ' where ' + column +
    ' is not null group by ' + column + ' having count(*) > 1) d)')} = 0 then 'pass' else 'warn' end as status"""
    for table, column, tests in (
        ("bronze_impressions", "impression_id", ("not_null",)),
        ("bronze_cookie_proxy", "cookie_token", ("not_null", "unique")),
        ("bronze_ttd_match", "ttd_id_token", ("not_null", "unique")),
        ("bronze_device_match", "device_id_token", ("not_null", "unique")),
        ("bronze_member_proxy", "member_proxy_id", ("not_null", "unique")),
        ("bronze_purchases", "purchase_line_item_id", ("not_null", "unique")),
        ("silver_cookie_proxy", "cookie_token", ("not_null", "unique")),
        ("silver_ttd_match", "ttd_id_token", ("not_null", "unique")),
        ("silver_device_match", "device_id_token", ("not_null", "unique")),
        ("silver_purchases", "purchase_line_item_id", ("not_null", "unique")))
    for test in tests)

IMPRESSION_COLUMNS = ("req_time", "campaignid", "partnerid", "creative", "sitename", "platform",
                      "sourcefile", "adgroupid", "devicetype", "cookie_token", "ttd_id_token",
                      "device_id_token", "has_cookie", "has_ttd_id", "has_device_id",
                      "ingested_at", "file_source_name")

PROFILE_COLUMN_NULLS_SQL = "\nunion all\n".join(
    f"select '{c}' as column_name, bool_or({c} is null) as has_nulls from impressions"
    for c in IMPRESSION_COLUMNS)

COLUMN_PROFILE_STATS_SQL = "\nunion all\n".join(
    f"""select '{c}' as column_name, count(*) - count({c}) as null_count, count({c}) as non_null_count,
  count(distinct {c}) as distinct_count, cast(min(length({c})) as int) as min_length,
  cast(max(length({c})) as int) as max_length, count(*) filter (where {c} = '') as empty_count
from impressions""" for c in IMPRESSION_COLUMNS)

PURCHASE_COLUMNS = ("transaction_date", "item_scan_timestamp", "transaction_token",
                    "line_item_number", "store_id", "channel_type", "product_token",
                    "total_basket_quantity", "total_sales_amount", "total_discount_amount",
                    "total_markdown_amount", "member_token", "ingested_at", "file_source_name")

PROFILE_COLUMN_TYPES_SQL = "\nunion all\n".join(
    f"""select '{c}' as column_name, case
  when count({c}) = 0 then 'string'
  when count(*) filter (where regexp_full_match({c}, '[+-]?[0-9]+')
                          and try_cast({c} as bigint) is not null) = count({c}) then 'bigint'
  when count(*) filter (where regexp_full_match({c},
         '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count({c}) then 'double'
  when count(*) filter (where lower({c}) in ('true', 'false')) = count({c}) then 'boolean'
  else 'string' end as inferred_type
from purchases""" for c in PURCHASE_COLUMNS)

_LATER_IDENTITY_MAP = re.sub(r"\b(cookie_proxy|ttd_match|device_match|member_proxy)\b", r"\1_next", IDENTITY_MAP_SQL)
_MEMBER_SETS = """select token_type, token_identifier, list_sort(list(distinct member_token)) as members
  from ({map}) where token_identifier is not null and member_token is not null group by all"""

IDENTITY_MAP_CHANGES_SQL = f"""
with old as ({_MEMBER_SETS.format(map=IDENTITY_MAP_SQL)}),
now as ({_MEMBER_SETS.format(map=_LATER_IDENTITY_MAP)})
select token_type, token_identifier, coalesce(old.members, []) as old_members, coalesce(now.members, []) as new_members,
  case when old.members is null then 'gained' when now.members is null then 'lost' else 'changed' end as change
from old full join now using (token_type, token_identifier)
where old.members is distinct from now.members"""

CAMPAIGN_INCREMENTAL_LIFT_SQL = _with("member_exposures", "silver_purchases") + """,
begun as (select campaign_id, member_token, cast(min(exposure_timestamp) as date) as day
  from member_exposures group by all having min(exposure_timestamp) is not null),
member_days as (
  select d.day, m.member_token,
    least(2, count(distinct p.transaction_token) filter (cast(p.item_scan_timestamp as date) < d.day)) as prior,
    coalesce(sum(p.total_sales_amount) filter (cast(p.item_scan_timestamp as date) >= d.day), 0) as revenue
  from (select distinct day from begun) d
  cross join (select distinct member_token from silver_member_proxy where member_token is not null) m
  left join silver_purchases p on p.member_token = m.member_token
    and cast(p.item_scan_timestamp as date) between d.day - 14 and d.day + 13
  group by all),
exposed as (select b.campaign_id, day, prior, count(*) as n, sum(revenue) as revenue
  from begun b join member_days using (day, member_token) group by all),
compared as (
  select e.campaign_id, e.n, e.revenue, (
    select avg(cast(c.revenue as double)) from member_days c where c.day = e.day and c.prior = e.prior and not exists (
      select 1 from member_exposures x where x.member_token = c.member_token and x.campaign_id is not distinct from e.campaign_id)) as mean
  from exposed e),
totals as (
  select campaign_id, cast(coalesce(sum(n) filter (mean is not null), 0) as bigint) as exposed_members,
    cast(coalesce(sum(n) filter (mean is null), 0) as bigint) as unmatched_members,
    cast(coalesce(sum(revenue) filter (mean is not null), 0) as decimal(20,2)) as exposed_revenue,
    coalesce(sum(n * mean), 0) as control_revenue
  from compared group by campaign_id)
select *, exposed_revenue - control_revenue as incremental_revenue,
  (exposed_revenue - control_revenue) / nullif(control_revenue, 0) as lift
from totals"""
