"""As-of lookups per key: the nearest marker before or after each probe.

Last-touch attribution asks, for every purchase line, for the member's latest
exposure at or before the scan.  Pairing each line with every exposure in the
lookback is quadratic per member; a single window per member puts a very
active member (a shared kiosk cookie) into one task.  This operator does
neither:

1. Markers and probes are stacked and stored once.  All rows of a key form one
   cell.  A cell with more than ``cell_rows`` rows is cut at quantiles of its
   times, again and again until every cell is small enough.  Cells thus follow
   the rows, not the clock: a member with millions of exposures in one hour is
   spread over as many tasks as one with as many in a year.  Only rows at one
   and the same instant stay together.
2. Inside a cell a running ``last(..., ignorenulls)`` over time order carries
   the nearest marker to each probe.
3. If any key was cut, one row per cell (latest and earliest marker, summed
   weight) is carried across the cells of a key.  A probe's answer is the
   in-cell marker if any, else the carried one.

Several lookups (each a probe time column, a direction and whether equal
times count) run in the same pass.  Among markers at the same instant the
greatest payload is the latest, so tie-breaks are the payload's field order.
Optional weights give running sums over the markers on the probe's side.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.session import materialize

# Rows of one key that a task takes before the key is cut.
CELL_ROWS = 500_000
# No table is cut into more cells than about this, which bounds what is broadcast.
MOST_CELLS = 2_000
# Cuts per cell and round.
CUTS = 63


@dataclass(frozen=True)
class Lookup:
    """One lookup per probe: the time column, the direction and tie handling.

    ``backward``: the latest marker at or before the time (strictly before
    when not ``inclusive``).  ``forward``: the earliest marker at or after it
    (strictly after when not inclusive).
    """

    name: str
    time: str
    direction: str = "backward"
    inclusive: bool = True

    def __post_init__(self):
        if self.direction not in ("backward", "forward"):
            raise ValueError("direction must be 'backward' or 'forward'")


def _cut_cells(rows: DataFrame, cell_rows: int) -> tuple[DataFrame, bool]:
    """``rows`` with ``_b``, the cell within its key in time order, and whether any key was cut."""
    limit = max(cell_rows, rows.count() // MOST_CELLS)
    rows, cut = rows.withColumn("_b", F.lit(0).cast("long")), False
    quantiles = F.percentile_approx("_t", [(n + 1) / (CUTS + 1) for n in range(CUTS)], 10_000)
    while True:
        # At most rows / limit cells can be too full, so their cuts are small enough to broadcast.
        full = rows.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_low"), F.max("_t").alias("_high")) \
            .where((F.col("_n") > limit) & (F.col("_low") < F.col("_high"))).select("_k", "_b")
        cuts = materialize(rows.join(F.broadcast(full), ["_k", "_b"], "left_semi").groupBy("_k", "_b").agg(quantiles.alias("_cuts")))
        if cuts.isEmpty():
            return rows, cut
        # Rows at a cut have their own place between those before and after, so every round divides each full cell.
        place = F.size(F.filter("_cuts", lambda c: c < F.col("_t"))) + F.size(F.filter("_cuts", lambda c: c <= F.col("_t")))
        rows = rows.join(F.broadcast(cuts), ["_k", "_b"], "left").withColumn(
            "_b", F.col("_b") * (2 * CUTS + 1) + F.when(F.col("_cuts").isNull(), 0).otherwise(place)).drop("_cuts")
        cut = True


def asof_lookups(markers: DataFrame, probes: DataFrame, *, key: str, marker_time: str,
                 payload: list[str], probe_columns: list[str], lookups: list[Lookup],
                 weights: dict[str, Column] | None = None,
                 cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per probe and lookup: ``probe_columns``, ``lookup`` (its name),
    ``marker`` (struct of ``t`` and ``payload``, NULL if none) and a column for
    each of ``weights``: its sum over the markers on the probe's side (backward
    lookups; 0 for forward ones).

    Probes whose key or lookup time is NULL are left out.
    """
    weights = weights or {}
    has_back = any(lk.direction == "backward" for lk in lookups)
    has_fwd = any(lk.direction == "forward" for lk in lookups)

    marker_struct = F.struct(F.col(marker_time).alias("t"), *[F.col(c) for c in payload])
    # Keys only bring rows together, so 16 bytes stand for each.
    short_key = F.unhex(F.md5(F.col(key).cast("string")))
    m = markers.where(F.col(key).isNotNull() & F.col(marker_time).isNotNull()).select(
        short_key.alias("_k"), F.col(marker_time).alias("_t"), marker_struct.alias("_m"),
        *[w.alias(f"_w_{name}") for name, w in weights.items()])
    none = {name: F.lit(0).cast(m.schema[f"_w_{name}"].dataType) for name in weights}
    m_type = m.schema["_m"].dataType

    # One probe row per lookup.  Side orders equal times: markers are 0,
    # inclusive probes +1 (after them), exclusive probes -1 (before them).
    specs = [F.struct(F.lit(i).alias("l"), F.col(lk.time).alias("t"),
                      F.lit(1 if lk.inclusive else -1).alias("s"))
             for i, lk in enumerate(lookups)]
    p = probes.select(short_key.alias("_k"), F.struct(*[F.col(c) for c in probe_columns]).alias("_p"),
                      F.explode(F.array(*specs)).alias("_q"))
    p = p.select("_k", "_p", F.col("_q.l").alias("_l"), F.col("_q.t").alias("_t"),
                 F.col("_q.s").alias("_s")).where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    p_type = p.schema["_p"].dataType

    stacked = (m.select("_k", "_t", F.lit(0).alias("_s"), F.lit(None).cast("int").alias("_l"), "_m",
                     *[f"_w_{name}" for name in weights], F.lit(None).cast(p_type).alias("_p"))
            .unionByName(p.select("_k", "_t", "_s", "_l", F.lit(None).cast(m_type).alias("_m"),
                                  *[zero.alias(f"_w_{name}") for name, zero in none.items()], "_p")))
    # The cuts, the lookups and the carried markers all come from these rows: write them once.
    cells, cut = _cut_cells(materialize(stacked), cell_rows)

    cell = Window.partitionBy("_k", "_b")
    cols = [F.col(c) for c in ("_k", "_b", "_s", "_l", "_p")]
    summary = []
    if has_back:
        back = cell.orderBy(F.col("_t").asc(), F.col("_s").asc(), F.col("_m").asc_nulls_first()) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols.append(F.last("_m", ignorenulls=True).over(back).alias("_near_b"))
        summary.append(F.max("_m").alias("_cell_last"))
        for name in weights:
            cols.append(F.sum(f"_w_{name}").over(back).alias(f"_run_{name}"))
            summary.append(F.sum(f"_w_{name}").alias(f"_cell_{name}"))
    if has_fwd:
        fwd = cell.orderBy(F.col("_t").desc(), F.col("_s").asc(), F.col("_m").desc_nulls_first()) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols.append(F.last("_m", ignorenulls=True).over(fwd).alias("_near_f"))
        summary.append(F.min("_m").alias("_cell_first"))
    found = cells.select(*cols).where(F.col("_s") != 0)

    carried = {"_prev": F.lit(None).cast(m_type), "_next": F.lit(None).cast(m_type)} | {
        f"_prev_{name}": zero for name, zero in none.items()}
    if cut:
        # One row per cell, carried across the cells of the same key.
        earlier = Window.partitionBy("_k").orderBy(F.col("_b").asc()).rowsBetween(Window.unboundedPreceding, -1)
        later = Window.partitionBy("_k").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
        if has_back:
            carried["_prev"] = F.last("_cell_last", ignorenulls=True).over(earlier)
            for name in weights:
                carried[f"_prev_{name}"] = F.sum(f"_cell_{name}").over(earlier)
        if has_fwd:
            carried["_next"] = F.last("_cell_first", ignorenulls=True).over(later)
        found = found.join(cells.groupBy("_k", "_b").agg(*summary).select(
            "_k", "_b", *[c.alias(name) for name, c in carried.items()]), ["_k", "_b"], "left")
    else:
        found = found.withColumns(carried)

    names = F.element_at(F.array(*[F.lit(lk.name) for lk in lookups]), F.col("_l") + 1)
    backward = F.element_at(F.array(*[F.lit(lk.direction == "backward") for lk in lookups]),
                            F.col("_l") + 1)
    back_marker = F.coalesce("_near_b", "_prev") if has_back else F.lit(None).cast(m_type)
    fwd_marker = F.coalesce("_near_f", "_next") if has_fwd else F.lit(None).cast(m_type)
    out = [F.col(f"_p.{c}").alias(c) for c in probe_columns]
    out += [names.alias("lookup"), F.when(backward, back_marker).otherwise(fwd_marker).alias("marker")]
    for name, zero in none.items():
        total = F.col(f"_run_{name}") + F.coalesce(f"_prev_{name}", zero) if has_back else zero
        out.append(F.when(backward, total).otherwise(zero).alias(name))
    return found.select(*out)


def asof_scan(markers: DataFrame, probes: DataFrame, *, key: str, marker_time: str,
              payload: list[str], probe_time: str, probe_columns: list[str],
              weights: dict[str, Column] | None = None, inclusive: bool = True,
              direction: str = "backward",
              cell_rows: int = CELL_ROWS) -> DataFrame:
    """A single lookup per probe; see ``asof_lookups``.  Drops the ``lookup`` column."""
    found = asof_lookups(markers, probes, key=key, marker_time=marker_time, payload=payload,
                         probe_columns=probe_columns,
                         lookups=[Lookup("only", probe_time, direction, inclusive)],
                         weights=weights, cell_rows=cell_rows)
    return found.drop("lookup")


def pivot_lookups(found: DataFrame, id_columns: list[str], lookups: list[Lookup],
                  fields: list[str]) -> DataFrame:
    """Long ``asof_lookups`` output to one row per probe with ``<lookup>_<field>`` columns."""
    aggs = [F.max(F.when(F.col("lookup") == lk.name, F.col(f))).alias(f"{lk.name}_{f}")
            for lk in lookups for f in fields]
    return found.groupBy(*id_columns).agg(*aggs)
