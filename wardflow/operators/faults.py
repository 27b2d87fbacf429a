"""Fault planting: dirty an encounter table at known rates and log every changed cell.

Every draw is a keyed hash of (seed, fault, row key[, item]), so a rerun with the same seed
gives the same faults at any partitioning. Each operator returns the dirty table and a
ledger with one row per changed cell: (row key, column_name, old_value, new_value).

Exact-count choices (copies, swaps, a seeded order) rank rows by their draw. The k-th
smallest draw is found by counting draws by their leading bits, so no step sorts the whole
table in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import rules as R
from wardflow.functions.dates import parse_iso_date
from wardflow.functions.hashing import pick, uniform
from wardflow.operators.keys import ids_by_draw

LEDGER_SCHEMA = "source_line bigint, column_name string, old_value string, new_value string"
#: Rows that the search for a rank may sort at once.
FEW_ROWS = 10_000

Change = tuple[str, Column, Column]  # column, new value, changed?


def apply_changes(df: DataFrame, changes: Sequence[Change], key: str = "source_line") -> tuple[DataFrame, DataFrame]:
    """The table with each change applied where its flag holds, and the ledger of changed cells."""
    dirty = df.withColumns({c: F.when(flag, new).otherwise(F.col(c)) for c, new, flag in changes})
    entries = F.array(*[
        F.when(flag, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"),
                              new.cast("string").alias("new_value")))
        for c, new, flag in changes])
    ledger = df.select(F.col(key), F.inline(F.filter(entries, lambda x: x.isNotNull())))
    return dirty, ledger.withColumnRenamed(key, "source_line")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def missing_changes(seed: int, null_rates: Mapping[str, float], empty_rates: Mapping[str, float],
                    key: str = "source_line") -> list[Change]:
    out: list[Change] = []
    for c, rate in null_rates.items():
        out.append((c, F.lit(None), _true(F.col(c).isNotNull() & (uniform(seed, f"null:{c}", key) < rate))))
    for c, rate in empty_rates.items():
        out.append((c, F.lit(""), _true(F.col(c).isNotNull() & (F.col(c) != "") & (uniform(seed, f"empty:{c}", key) < rate))))
    return out


def inject_missing(df: DataFrame, seed: int = 42, null_rates: Mapping[str, float] = R.NULL_RATES,
                   empty_rates: Mapping[str, float] = R.EMPTY_RATES, key: str = "source_line"):
    """Null (or blank) non-null cells at per-column rates."""
    return apply_changes(df, missing_changes(seed, null_rates, empty_rates, key), key)


def inject_typos(df: DataFrame, seed: int = 42, rate: float = R.TYPO_RATE,
                 variants: Mapping[str, Mapping[str, list[str]]] = R.TYPO_VARIANTS, key: str = "source_line"):
    """Replace values that have known misspellings by one of them, chosen uniformly."""
    changes: list[Change] = []
    for c, table in variants.items():
        u2 = uniform(seed, f"typo-pick:{c}", key)
        new = None
        for canonical, options in table.items():
            new = (F.when if new is None else new.when)(F.col(c) == canonical, pick(u2, options))
        eligible = F.col(c).isin(list(table))
        changes.append((c, new, _true(eligible & (uniform(seed, f"typo:{c}", key) < rate))))
    return apply_changes(df, changes, key)


def corrupt_code(code: Column, u_op: Column, u_pos: Column, u_digit: Column) -> Column:
    """X over a non-first character, an appended digit or (longer than 3) a cut to 3 characters.

    The result always differs from the input: when the chosen character is already X, a
    digit is appended instead.
    """
    n = F.length(code)
    op = F.floor(u_op * F.when(n > 3, 3).otherwise(2))
    pos = (F.lit(2) + F.floor(u_pos * (n - 1))).cast("int")
    replaced = F.overlay(code, F.lit("X"), pos, F.lit(1))
    appended = F.concat(code, F.floor(u_digit * 10).cast("int").cast("string"))
    can_replace = (n >= 2) & (F.substring(code, pos, 1) != F.lit("X"))
    return F.when((op == 0) & can_replace, replaced).when(op == 2, F.substring(code, 1, 3)).otherwise(appended)


def inject_code_errors(df: DataFrame, seed: int = 42, rate: float = R.CODE_ERROR_RATE, key: str = "source_line"):
    """Corrupt the primary code and each item of the secondary list independently at `rate`."""
    p = F.col("primary_dx_code")
    p_new = corrupt_code(p, uniform(seed, "code-op", key), uniform(seed, "code-pos", key), uniform(seed, "code-digit", key))
    p_flag = _true((p != "") & (uniform(seed, "code", key) < rate))
    items = F.split(F.col("secondary_dx_codes"), r"\|")

    def item(x: Column, i: Column) -> Column:
        hit = (x != "") & (uniform(seed, "code-item", key, i) < rate)
        new = corrupt_code(x, uniform(seed, "code-item-op", key, i), uniform(seed, "code-item-pos", key, i),
                           uniform(seed, "code-item-digit", key, i))
        return F.when(_true(hit), new).otherwise(x)

    s_new = F.array_join(F.transform(items, item), "|")
    s_flag = _true(F.col("secondary_dx_codes").isNotNull() & (s_new != F.col("secondary_dx_codes")))
    return apply_changes(df, [("primary_dx_code", p_new, p_flag), ("secondary_dx_codes", s_new, s_flag)], key)


def inject_invalid_values(df: DataFrame, seed: int = 42, pools: Mapping[str, tuple[float, list]] = R.INVALID_POOLS,
                          vital_rate: float = R.IMPOSSIBLE_VITAL_RATE,
                          vital_pools: Mapping[str, list[float]] = R.IMPOSSIBLE_VITALS, key: str = "source_line"):
    """Substitute invalid values from fixed pools; one vital per hit row gets an impossible value."""
    changes: list[Change] = []
    for c, (rate, pool) in pools.items():
        new = pick(uniform(seed, f"invalid-pick:{c}", key), pool)
        hit = uniform(seed, f"invalid:{c}", key) < rate
        changes.append((c, new, _true(hit & ~F.col(c).eqNullSafe(new))))
    which = F.floor(uniform(seed, "vital-which", key) * len(vital_pools))
    vital_hit = uniform(seed, "vital", key) < vital_rate
    for i, (c, pool) in enumerate(vital_pools.items()):
        new = pick(uniform(seed, f"vital-pick:{c}", key), pool)
        changes.append((c, new, _true(vital_hit & (which == i) & ~F.col(c).eqNullSafe(new))))
    return apply_changes(df, changes, key)


def amount_value(seed: int, key: str = "source_line", c: str = "total_charges_usd",
                 times_rate: float = R.CHARGE_TIMES_100_RATE, neg_rate: float = R.NEGATIVE_CHARGE_RATE):
    """(new value, times-100 hit, negation hit) for the charge column."""
    times = _true(F.col(c).isNotNull() & (uniform(seed, "times100", key) < times_rate))
    neg = _true(F.col(c).isNotNull() & (uniform(seed, "negate", key) < neg_rate))
    new = F.col(c) * F.when(times, 100.0).otherwise(1.0) * F.when(neg, -1.0).otherwise(1.0)
    return new, times, neg


def inject_amount_errors(df: DataFrame, seed: int = 42, key: str = "source_line"):
    """Multiply charges by 100 at 2%, then independently negate at 1.5%."""
    new, times, neg = amount_value(seed, key)
    flag = (times | neg) & (new != F.col("total_charges_usd"))
    return apply_changes(df, [("total_charges_usd", new, _true(flag))], key)


def inject_interval_errors(df: DataFrame, seed: int = 42, key: str = "source_line"):
    """Overlong stays (30..120 days) at 1.5%; else discharges 1..5 days before admission at 0.5%."""
    admit = parse_iso_date("admit_date")
    ok = admit.isNotNull()
    lo, hi = R.LONG_STAY_DAYS
    long_hit = _true(ok & (uniform(seed, "long-stay", key) < R.LONG_STAY_RATE))
    stay = (F.lit(lo) + F.floor(uniform(seed, "long-stay-days", key) * (hi - lo + 1))).cast("int")
    elo, ehi = R.EARLY_DISCHARGE_DAYS
    early_hit = _true(ok & ~long_hit & (uniform(seed, "early", key) < R.EARLY_DISCHARGE_RATE))
    back = (F.lit(elo) + F.floor(uniform(seed, "early-days", key) * (ehi - elo + 1))).cast("int")
    discharge = (F.when(long_hit, F.date_format(F.date_add(admit, stay), "yyyy-MM-dd"))
                 .otherwise(F.date_format(F.date_sub(admit, back), "yyyy-MM-dd")))
    d_flag = (long_hit | early_hit) & ~F.col("discharge_date").eqNullSafe(discharge)
    los = stay.cast("double")
    l_flag = long_hit & ~F.col("length_of_stay_days").eqNullSafe(los)
    return apply_changes(df, [("discharge_date", discharge, d_flag), ("length_of_stay_days", los, l_flag)], key)


# --- exact-count choices ---------------------------------------------------------------


def kth_smallest(df: DataFrame, draw: str, key: str, ks: Sequence[int], shift: int = 37) -> dict[int, tuple[float, int]]:
    """The (draw, key) pair at each 1-based rank k in ascending (draw, key) order.

    Counts of the draws' leading bits (at most 65,536 rows) locate each rank. If still many rows
    share those bits, the next 16 bits are counted among them, so few rows are ever sorted.
    """
    bits = F.shiftright((F.col(draw) * 2**53).cast("bigint"), shift)
    counts = df.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n")).collect()
    out: dict[int, tuple[float, int]] = {}
    seen = 0
    for value, n in sorted((r["bits"], r["n"]) for r in counts):
        ranks = [k - seen for k in ks if seen < k <= seen + n]
        if ranks:
            rows = df.where(bits == value)
            if n > FEW_ROWS and shift:
                found = kth_smallest(rows, draw, key, ranks, max(shift - 16, 0))
            else:
                ordered = rows.select(draw, key).orderBy(draw, key).collect()
                found = {k: tuple(ordered[k - 1]) for k in ranks}
            out |= {k + seen: pair for k, pair in found.items()}
        seen += n
    return out


def _at_or_below(draw: str, key: str, bound: tuple[float, int] | None) -> Column:
    if bound is None:
        return F.lit(False)
    u, k = bound
    return (F.col(draw) < F.lit(u)) | ((F.col(draw) == F.lit(u)) & (F.col(key) <= F.lit(k)))


def choose_rows(df: DataFrame, seed: int, tag: str, counts: Sequence[int], key: str = "source_line") -> tuple[DataFrame, list[Column]]:
    """Add draw `_u` and return predicates selecting the first counts[i] rows in draw order."""
    d = df.withColumn("_u", uniform(seed, tag, key))
    ks = sorted({k for k in counts if k > 0})
    bounds = kth_smallest(d.select(key, "_u"), "_u", key, ks) if ks else {}
    return d, [_at_or_below("_u", key, bounds.get(k)) for k in counts]


def inject_duplicates(df: DataFrame, seed: int = 42, rate: float = R.DUPLICATE_RATE, key: str = "source_line"):
    """Copy exactly floor(N * rate) seeded rows once each, under new keys above the current maximum.

    Returns (table with copies appended, copies as (copied_source_line, new_source_line)).
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.max(key).alias("m")).first()
    k = math.floor(stats["n"] * rate)
    d, (chosen,) = choose_rows(df, seed, "duplicate", [k], key)
    picked = ids_by_draw(d.where(chosen).select(key, "_u"), "_u", "_rank", key)
    copies = picked.select(F.col(key).alias("copied_source_line"),
                           (F.lit(stats["m"] or 0) + F.col("_rank")).cast("bigint").alias("new_source_line"))
    rows = df.join(copies, df[key] == copies["copied_source_line"]).drop(key, "copied_source_line") \
             .withColumnRenamed("new_source_line", key).select(*df.columns)
    return df.unionByName(rows), copies


SWAPPED = (("dates", "admit_date", "discharge_date"), ("names", "first_name", "last_name"))


def choose_swaps(df: DataFrame, seed: int = 42, rate: float = R.SWAP_RATE, key: str = "source_line") -> DataFrame:
    """Add `swap_type`: dates on ceil(k/2) and names on the rest of exactly k = floor(N * rate) rows, else null."""
    k = math.floor(df.count() * rate)
    d, (dates, chosen) = choose_rows(df, seed, "swap", [math.ceil(k / 2), k], key)
    return d.withColumn("swap_type", F.when(dates, "dates").when(chosen, "names")).drop("_u")


def swap_values(df: DataFrame) -> DataFrame:
    """Exchange the two values that a row's `swap_type` names."""
    exprs = {}
    for name, a, b in SWAPPED:
        hit = _true(F.col("swap_type") == name)
        exprs |= {a: F.when(hit, F.col(b)).otherwise(F.col(a)), b: F.when(hit, F.col(a)).otherwise(F.col(b))}
    return df.withColumns(exprs)


def inject_swaps(df: DataFrame, seed: int = 42, rate: float = R.SWAP_RATE, key: str = "source_line"):
    """Swap the two dates or the two names of chosen rows.

    Returns (table with swapped values, chosen rows as (source_line, swap_type)).
    """
    d = choose_swaps(df, seed, rate, key)
    return swap_values(d).drop("swap_type"), d.where("swap_type is not null").select(key, "swap_type")


def shuffle_rows(df: DataFrame, seed: int = 42, key: str = "source_line") -> DataFrame:
    """Positions 1..N in a seeded random order: (key, position)."""
    d = df.select(key, uniform(seed, "shuffle", key).alias("_u"))
    return ids_by_draw(d, "_u", "position", key).select(key, "position")


def in_shuffled_order(df: DataFrame, parts: int, seed: int = 42, key: str = "source_line") -> DataFrame:
    """Whole rows in the order of `shuffle_rows`, each with its position as `row_order`, in so many partitions.

    A row's draw tells its partition, so wide rows are shuffled once and joined only with the partitions' sizes.
    """
    draw = uniform(seed, "shuffle", key)
    part = F.floor(draw * parts).cast("int")
    sizes = df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = df.withColumns({"_u": draw, "_part": part}).repartitionById(parts, F.col("_part")).sortWithinPartitions("_u", key)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the row's place in its partition, from 0
    placed = placed.withColumn("_row", row).join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
    return placed.select(*df.columns, (F.col("_before") + F.col("_row") + 1).alias("row_order"))


def plan_rows(df: DataFrame, stage: str, seed: int = 42, duplicate_rate: float = R.DUPLICATE_RATE, swap_rate: float = R.SWAP_RATE,
              key: str = "source_line") -> DataFrame:
    """Copies, swaps and a new order together, decided on the keys alone.

    One row for each row of the table to be: `read_key`, the row it is read from, its own key,
    the `swap_type` done to it, if any, and its `position`. Copies get keys of their own first,
    so they can be swapped as well. The plan's rows before the last two choices are written to `stage`.
    """
    keys = df.select(key)
    _, copies = inject_duplicates(keys, seed, duplicate_rate, key)
    rows = keys.select(F.col(key).alias("read_key"), key).unionByName(copies.select(F.col("copied_source_line").alias("read_key"), F.col("new_source_line").alias(key)))
    rows.write.parquet(stage)
    rows = df.sparkSession.read.parquet(stage)
    return choose_swaps(rows, seed, swap_rate, key).join(shuffle_rows(rows, seed, key), key)
