"""Which columns of the vehicle records nearly determine another, and the records that break such a rule."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.scalar import row_digest

COLUMNS = sorted(
    ["UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_BODY_STYL_ID", "EMER_RESPNDR_FL"]
    + ["FIN_RESP_PROOF_ID", "FIN_RESP_TYPE_ID", "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT", "TOT_INJRY_CNT"]
)
#: Rows that must share the given values before they say anything about the target.
LEAST_ROWS = 10
#: A rule may be wrong this much less often than always guessing the commonest target value.
TIMES_BETTER = 5

# A rule is (target, one, two): positions in COLUMNS. Rules with a single given column have NULL for the second.
Rule = tuple[int, int, int | None]
RULE = ["target", "one", "two"]
GIVEN = [*RULE, "value_1", "value_2"]


def _structs(rows: Iterable[tuple], names: list[str]) -> Column:
    """The rows, known before the job runs, as one constant list of structs."""
    kind = ", ".join(f"{name}: int" for name in names)
    listed = ", ".join(f"struct({', '.join('null' if v is None else str(v) for v in row)})" for row in rows)
    return F.expr(f"cast(array({listed}) as array<struct<{kind}>>)")


def _value(position: str) -> Column:
    return F.get("values", F.col(position))


def _applied(rows: DataFrame, rules: list[Rule], *keep: str) -> DataFrame:
    """Each row under each rule that its values are known for."""
    found = rows.select("values", *keep, F.inline(_structs(rules, RULE)))
    found = found.select(*keep, *RULE, _value("one").alias("value_1"), _value("two").alias("value_2"), _value("target").alias("value"))
    return found.where("value is not null and value_1 is not null and (two is null or value_2 is not null)")


def _texts() -> Column:
    return F.array(*[F.col(c).cast("string") for c in COLUMNS]).alias("values")


def _kinds(units: DataFrame) -> DataFrame:
    """The different values of COLUMNS, each with its number of distinct records.

    Records are told apart by a digest, so whole ones are not shuffled. Kinds of one model lie together: most sets of
    columns then meet the same values again in the same task, which adds them up before the next shuffle.
    """
    rows = units.select(F.unhex(row_digest(units.columns)).alias("digest"), _texts()).repartition("digest").distinct()
    kinds = rows.groupBy("values").agg(F.count("*").alias("n"))
    return kinds.repartitionByRange(*[F.get("values", F.lit(COLUMNS.index(c))) for c in ("VEH_MOD_ID", "VEH_MOD_YEAR", "VEH_COLOR_ID")])


def _counted(kinds: DataFrame, rules: list[Rule]) -> DataFrame:
    """For each rule and given values, how often each target value comes with them, and whether it is their commonest.

    Rules over the same columns need the same counts, so rows are counted once for each set of columns. What is shuffled
    grows with the number of different values, not of rows.
    """
    sets = sorted({tuple(sorted(p for p in rule if p is not None)) for rule in rules})
    places = ["a", "b", "c"][: len(sets[0])]
    cells = kinds.select("values", "n", F.inline(_structs(sets, places)))
    values = [f"value_{p}" for p in places]
    cells = cells.select("n", *places, *[_value(p).alias(v) for p, v in zip(places, values)]).dropna(subset=values)
    cells = cells.groupBy(*places, *values).agg(F.sum("n").alias("n"))

    def turned(target: str) -> Column:
        one, *rest = [p for p in places if p != target]
        two, value_2 = (F.col(rest[0]), F.col(f"value_{rest[0]}")) if rest else (F.lit(None).cast("int"), F.lit(None).cast("string"))
        named = zip([*GIVEN, "value"], [F.col(target), F.col(one), two, F.col(f"value_{one}"), value_2, F.col(f"value_{target}")])
        return F.struct(*[c.alias(n) for n, c in named])

    counts = cells.select("n", F.inline(F.array(*map(turned, places))))
    if len(rules) < len(sets) * len(places):
        counts = counts.where(F.concat_ws(" ", *RULE).isin([" ".join(str(p) for p in rule if p is not None) for rule in rules]))
    same = Window.partitionBy(*GIVEN)
    first = F.row_number().over(same.orderBy(F.desc("n"), "value")) == 1
    return counts.withColumns({"commonest": first, "_rows": F.sum("n").over(same)}).where(F.col("_rows") >= LEAST_ROWS)


def _judged(counts: DataFrame) -> DataFrame:
    """Rules whose breaking rows are few enough: target, one, two, n_rows, n_breaking, n_guess."""
    by_value = counts.groupBy(*RULE, "value").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("commonest"), F.col("n")).otherwise(0)).alias("kept"))
    totals = by_value.groupBy(*RULE).agg(
        F.sum("n").alias("n_rows"), (F.sum("n") - F.sum("kept")).alias("n_breaking"), (F.sum("n") - F.max("n")).alias("n_guess")
    )
    return totals.where((F.col("n_guess") > 0) & (TIMES_BETTER * F.col("n_breaking") <= F.col("n_guess")))


def find_dependencies(units: DataFrame) -> DataFrame:
    """The columns, single or in pairs, that nearly determine another: target, column_1, column_2, n_rows, n_breaking, n_guess.

    Single columns are tried first. Pairs with a column that determines the target alone are left out, so only rules that
    no shorter one covers are counted. Repeated rows count once; rows with a NULL in a rule's columns don't count for it. The
    answer has at most one row for each possible rule (1274), however many vehicles there are.
    """
    spark = units.sparkSession
    kinds = _kinds(units).persist()
    places = range(len(COLUMNS))
    found = _judged(_counted(kinds, [(t, a, None) for t in places for a in places if a != t])).collect()
    alone = {(r.target, r.one) for r in found}
    pairs = [(t, a, b) for t in places for a, b in combinations(places, 2) if t not in (a, b) and not alone & {(t, a), (t, b)}]
    found += _judged(_counted(kinds, pairs)).collect() if pairs else []
    kinds.unpersist()
    rows = [(COLUMNS[r.target], COLUMNS[r.one], None if r.two is None else COLUMNS[r.two], r.n_rows, r.n_breaking, r.n_guess) for r in found]
    return spark.createDataFrame(rows, "target string, column_1 string, column_2 string, n_rows bigint, n_breaking bigint, n_guess bigint")


def breaking_rows(units: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Distinct vehicle records that lack the target value usual for their given values, each with the rule it breaks.

    Of target values that are equally common the first in order counts as the usual one. The columns are those of ``units``
    after target, column_1, column_2 and usual_value.
    """
    at = {name: k for k, name in enumerate(COLUMNS)}
    rules = [(at[r.target], at[r.column_1], None if r.column_2 is None else at[r.column_2]) for r in dependencies.collect()]
    names = F.array(*map(F.lit, COLUMNS))
    shown = [F.get(names, F.col(p)).alias(n) for p, n in zip(RULE, ["target", "column_1", "column_2"])]
    kind = F.unhex(row_digest(["values"])).alias("kind")
    rows = units.select(F.struct(*units.columns).alias("row"), _texts()).select("row", kind)
    if not rules:
        return rows.where("false").select(*[F.lit("").alias(n) for n in ["target", "column_1", "column_2", "usual_value"]], "row.*")
    kinds = _kinds(units)
    sizes = [[r for r in rules if (r[2] is None) == single] for single in (True, False)]
    usual = [_counted(kinds, some).where("commonest and n < _rows").select(*GIVEN, F.col("value").alias("usual_value")) for some in sizes if some]
    usual = usual[0].union(usual[1]) if len(usual) == 2 else usual[0]
    usual = usual.select(F.struct(*GIVEN).alias("given"), "usual_value")
    # Rules are applied to each kind of record once. Whole records only meet the kinds that break a rule.
    applied = _applied(kinds.select("values", kind), rules, "kind").withColumn("given", F.struct(*GIVEN))
    broken = applied.join(usual, "given").where("value != usual_value").select("kind", *RULE, "usual_value")
    return rows.join(broken, "kind").select(*shown, "usual_value", "row.*").distinct()


COLUMN_DEPENDENCIES_SQL = f"""
WITH u AS (SELECT row_number() OVER () AS r, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in COLUMNS)} FROM (SELECT DISTINCT * FROM units)),
l AS (UNPIVOT u ON {", ".join(COLUMNS)} INTO NAME c VALUE v),
s AS (SELECT t.c AS target, a.c AS column_1, NULL AS column_2, a.v AS v1, NULL AS v2, t.v AS v FROM l t JOIN l a ON a.r = t.r AND a.c <> t.c
      UNION ALL SELECT t.c, a.c, b.c, a.v, b.v, t.v FROM l t JOIN l a ON a.r = t.r AND a.c <> t.c JOIN l b ON b.r = t.r AND b.c <> t.c AND a.c < b.c),
g AS (SELECT target, column_1, column_2, v1, v2, v, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT *, sum(n) OVER w AS rows_of_group, max(n) OVER w AS most FROM g WINDOW w AS (PARTITION BY target, column_1, column_2, v1, v2)),
b AS (SELECT target, column_1, column_2, sum(rows_of_group - most) AS n_breaking
      FROM (SELECT DISTINCT target, column_1, column_2, v1, v2, rows_of_group, most FROM k WHERE rows_of_group >= {LEAST_ROWS}) GROUP BY ALL),
c AS (SELECT target, column_1, column_2, sum(n) AS n_rows, sum(n) - max(n) AS n_guess
      FROM (SELECT target, column_1, column_2, v, sum(n) AS n FROM k WHERE rows_of_group >= {LEAST_ROWS} GROUP BY ALL) GROUP BY ALL),
d AS (SELECT c.*, n_breaking FROM c JOIN b ON b.target = c.target AND b.column_1 = c.column_1 AND b.column_2 IS NOT DISTINCT FROM c.column_2
      WHERE n_guess > 0 AND {TIMES_BETTER} * n_breaking <= n_guess)
SELECT target, column_1, column_2, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_breaking AS BIGINT) AS n_breaking, CAST(n_guess AS BIGINT) AS n_guess FROM d
WHERE column_2 IS NULL OR NOT EXISTS (SELECT 1 FROM d e WHERE e.column_2 IS NULL AND e.target = d.target AND e.column_1 IN (d.column_1, d.column_2))
"""
