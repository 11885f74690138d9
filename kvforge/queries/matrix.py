"""Matrix queries over the intake tables, one function per query: ``fn(spark, tables_dir)``.

``tables_dir`` holds ``coo_lines.parquet``, one row per line of a matrix file. Matrix
``a`` is the usual left factor, ``b`` the right factor, ``c`` a third factor, ``g`` a
square link-weight matrix and ``v`` a column vector. Every query parses its matrices
strictly and fails on a malformed line.
"""

from __future__ import annotations

from heapq import nsmallest
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge import tables
from kvforge.operators import matrix as mx
from kvforge.operators.factorize import factorize
from kvforge.operators.graphs import link_groups, triangle_counts
from kvforge.operators.iterative import cheapest_paths, power_iteration
from kvforge.operators.ordering import number_rows
from kvforge.operators.recommend import recommend_columns
from kvforge.operators.regression import ridge_regression
from kvforge.operators.similar import similar_rows
from kvforge.operators.svd import truncated_svd
from kvforge.operators.user import flat_reduce_groups, reduce_groups, reduce_whole_groups
from kvforge.plans.jobs import multiply_staged
from kvforge.session import scratch_dir
from kvforge.sources.coo import coo_entries, read_cells, read_quarantine, write_validated
from kvforge.sources.coo_format import register_coo_format
from kvforge.sources.sinks import read_text_output, write_cells, write_coo

WELL_FORMED = ("a", "b", "c", "g", "v")
# The node of g that most links lead to.
HUB = 3


def _m(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.matrix(spark, tables_dir, name)


def _named(spark: SparkSession, tables_dir: str, names=WELL_FORMED) -> DataFrame:
    """Entries ``(matrix, i, j, v)`` of several matrices, all parsed strictly."""
    lines = tables.coo_lines(spark, tables_dir).where(F.col("matrix").isin(list(names)))
    return coo_entries(lines.select("matrix", "line"), keep=("matrix",))


def key_by_column_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.key_by_column(_m(spark, tables_dir, "a"))


def key_by_row_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.key_by_row(_m(spark, tables_dir, "b"))


def tagged_union_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.tagged_union([key_by_column_query(spark, tables_dir), key_by_row_query(spark, tables_dir)])


def tagged_union_many_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a keyed by column, and b, c, g and v keyed by row, tagged 0 to 4."""
    keyed = [mx.key_by_row(_m(spark, tables_dir, name), tag) for tag, name in enumerate("bcgv", start=1)]
    return mx.tagged_union([key_by_column_query(spark, tables_dir), *keyed])


def filter_by_tag_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.filter_by_tag(tagged_union_query(spark, tables_dir), 1)


def partial_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = tables.product_keys(spark, tables_dir, "a", "b")
    return mx.partial_products(_m(spark, tables_dir, "a"), _m(spark, tables_dir, "b"), keys=keys)


def sum_by_cell_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.sum_by_cell(_m(spark, tables_dir, "g"))


def matrix_multiply_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = tables.product_keys(spark, tables_dir, "a", "b")
    return mx.multiply(_m(spark, tables_dir, "a"), _m(spark, tables_dir, "b"), keys=keys)


def staged_matrix_multiply_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial products go to a stage folder as cell text; their sums, from there, to an output."""
    folder = scratch_dir(spark, "staged")
    left, right = _m(spark, tables_dir, "a"), _m(spark, tables_dir, "b")
    return read_cells(spark, multiply_staged(left, right, f"{folder}/stage", f"{folder}/output"))


def sort_by_cell_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_rows(matrix_multiply_query(spark, tables_dir), ["i", "j"]).select("pos", "i", "j", "v")


def cell_text_sink_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "cells")
    write_cells(matrix_multiply_query(spark, tables_dir), out)
    return read_text_output(spark, out)


def reduce_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User reduce per row of a: the row's sum (partial sums per task, then per row)."""
    rows = reduce_groups(_m(spark, tables_dir, "a"), "i", lambda r: {"value": F.sum(r.v)})
    return rows.withColumnRenamed("i", "key")


def flat_reduce_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User reduce per key of the tagged union: the per-key product of its two sides.

    The reduce is defined inside the query so it travels to the Python workers by value.
    """

    def pair_products(left, right):
        import pandas as pd

        pairs = left[["k", "idx", "v"]].merge(right[["k", "idx", "v"]], on="k", suffixes=("_l", "_r"))
        return pd.DataFrame(
            {
                "i": pairs["idx_l"].astype("int64"),
                "j": pairs["idx_r"].astype("int64"),
                "v": (pairs["v_l"] * pairs["v_r"]).astype("float64"),
            }
        )

    return flat_reduce_groups(tagged_union_query(spark, tables_dir), "k", pair_products, "i bigint, j bigint, v double")


def top_cells_per_row_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User reduce over all entries of a row of a: its three largest cells, NaN above numbers."""

    def largest(row, entries):
        # By column, so repeated coordinates follow each other.
        cells = ((sum((v for _, v in same), 0.0), j) for j, same in groupby(entries, itemgetter(0)))
        order = lambda cell: (1, -cell[0], cell[1]) if cell[0] == cell[0] else (0, 0.0, cell[1])
        for rank, (total, j) in enumerate(nsmallest(3, cells, key=order), start=1):
            yield row, rank, j, total

    return reduce_whole_groups(
        _m(spark, tables_dir, "a"), "i", largest, "i bigint, rank bigint, j bigint, v double", order_by=["j"]
    )


def matrix_transpose_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.transpose(_m(spark, tables_dir, "a"))


def matrix_symmetrize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.symmetrize(_m(spark, tables_dir, "g"))


def matrix_vector_multiply_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.multiply_vector(_m(spark, tables_dir, "a"), _m(spark, tables_dir, "v"))


def matrix_chain_multiply_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    chain = mx.multiply_chain([_m(spark, tables_dir, name) for name in ("a", "b", "c")])
    return chain.withColumnRenamed("j", "l")


def gram_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.gram(_m(spark, tables_dir, "b"))


def matrix_square_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _m(spark, tables_dir, "g")
    return mx.multiply(g, g, keys=tables.product_keys(spark, tables_dir, "g", "g"))


def matrix_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.summary(_named(spark, tables_dir))


def duplicate_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.duplicate_cells(_named(spark, tables_dir))


def zero_product_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.zero_cells(matrix_multiply_query(spark, tables_dir))


def join_key_fanout_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.join_key_fanout(_m(spark, tables_dir, "a"), _m(spark, tables_dir, "b"))


def power_iteration_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return power_iteration(_m(spark, tables_dir, "g"), steps=30)


def cheapest_paths_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest cost from every node of g to its hub, node 3."""
    return cheapest_paths(_m(spark, tables_dir, "g"), HUB)


def matrix_factorization_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of a's rows and columns, whose products estimate its missing cells."""
    return factorize(_m(spark, tables_dir, "a"), rank=8, max_iter=10)


def ridge_regression_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of b's columns that predict the values of v from b's rows, with a penalty of 100."""
    goals = _m(spark, tables_dir, "v").where("j = 0").select("i", F.col("v").alias("t"))
    return ridge_regression(_m(spark, tables_dir, "b"), goals, penalty=100.0)


def triangle_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many neighbours each node of g has, and in how many triangles it lies."""
    return triangle_counts(_m(spark, tables_dir, "g"))


def link_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of g's nodes that can all reach one another."""
    return link_groups(_m(spark, tables_dir, "g"))


def similar_readers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten readers whose scores are most like each reader's."""
    found = similar_rows(_m(spark, tables_dir, "r"), most=10)
    return found.select(F.col("i").alias("reader"), F.col("rank").cast("bigint").alias("rank"), "other", "similarity")


def recommended_works_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten works for each reader that they haven't scored, by the taste of readers like them."""
    found = recommend_columns(_m(spark, tables_dir, "r"), most=10)
    return found.select(F.col("i").alias("reader"), F.col("rank").cast("bigint").alias("rank"), F.col("j").alias("work"), "value")


def truncated_svd_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest singular values of the scores; both sides' vectors are written as matrices."""
    found = truncated_svd(_m(spark, tables_dir, "r"), most=10)
    folder = scratch_dir(spark, "directions")
    write_coo(found.left, f"{folder}/left")
    write_coo(found.right, f"{folder}/right")
    return spark.createDataFrame(list(enumerate(found.values, start=1)), "rank bigint, value double")


def coo_text_format_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product a times b, saved and loaded as a matrix by the format's name."""
    register_coo_format(spark)
    folder = scratch_dir(spark, "product")
    matrix_multiply_query(spark, tables_dir).write.format("coo").mode("append").save(folder)
    return spark.read.format("coo").load(folder)


def coo_validate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entries of good lines and a quarantine of bad lines with reasons, written in
    one pass as the two partitions of one table; the quarantine is returned."""
    root = scratch_dir(spark, "validated")
    write_validated(tables.coo_lines(spark, tables_dir), root)
    return read_quarantine(spark, root)


# --- Reference SQL (DuckDB) -------------------------------------------------------------

# Entries of the well-formed matrices: fields trimmed of U+0000..U+0020 and cast.
ENTRIES_SQL = r"""
WITH fields AS (
  SELECT matrix, string_split(line, ',') AS f FROM coo_lines WHERE matrix IN ('a', 'b', 'c', 'g', 'v')),
entries AS (
  SELECT matrix,
         CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS i,
         CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS j,
         CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS v
  FROM fields),
a AS (SELECT i, j, v FROM entries WHERE matrix = 'a'),
b AS (SELECT i, j, v FROM entries WHERE matrix = 'b'),
c AS (SELECT i, j, v FROM entries WHERE matrix = 'c'),
g AS (SELECT i, j, v FROM entries WHERE matrix = 'g'),
vec AS (SELECT i, j, v FROM entries WHERE matrix = 'v'),
ab AS (SELECT a.i, b.j, sum(a.v * b.v) + 0.0 AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j)
"""

KEY_BY_COLUMN_SQL = ENTRIES_SQL + "SELECT j AS k, 0 AS tag, i AS idx, v FROM a"
KEY_BY_ROW_SQL = ENTRIES_SQL + "SELECT i AS k, 1 AS tag, j AS idx, v FROM b"
TAGGED_UNION_SQL = ENTRIES_SQL + (
    "SELECT j AS k, 0 AS tag, i AS idx, v FROM a UNION ALL SELECT i AS k, 1 AS tag, j AS idx, v FROM b"
)
TAGGED_UNION_MANY_SQL = TAGGED_UNION_SQL + "".join(
    f" UNION ALL SELECT i, {tag}, j, v FROM {name}" for tag, name in ((2, "c"), (3, "g"), (4, "vec"))
)
TOP_CELLS_SQL = ENTRIES_SQL + (
    "SELECT i, rank, j, v FROM (SELECT i, j, sum(v) + 0.0 AS v, "
    "row_number() OVER (PARTITION BY i ORDER BY sum(v) DESC, j) AS rank FROM a GROUP BY i, j) WHERE rank <= 3"
)
CHEAPEST_PATHS_SQL = ENTRIES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
nodes AS (SELECT i AS node FROM g UNION SELECT j FROM g),
paths AS (
  SELECT node, 0.0::DOUBLE AS cost, 0 AS links FROM nodes WHERE node = 3
  UNION ALL
  SELECT g.j, min(p.cost + g.v), p.links + 1 FROM paths p JOIN g ON g.i = p.node
  WHERE p.links < (SELECT least(count(*), 40) FROM nodes) GROUP BY g.j, p.links)
SELECT node, min(cost) AS cost FROM paths GROUP BY node
"""
TRIANGLE_COUNTS_SQL = ENTRIES_SQL + """,
nodes AS (SELECT i AS node FROM g UNION SELECT j FROM g),
e AS (SELECT i AS x, j AS y FROM g WHERE i <> j UNION SELECT j, i FROM g WHERE i <> j),
n AS (SELECT x AS node, count(*) AS neighbours FROM e GROUP BY x),
t AS (
  SELECT a.x AS node, count(*) AS triangles
  FROM e a JOIN e b ON a.x = b.x AND a.y < b.y JOIN e c ON c.x = a.y AND c.y = b.y GROUP BY a.x)
SELECT node, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles
FROM nodes LEFT JOIN n USING (node) LEFT JOIN t USING (node)
"""
LINK_GROUPS_SQL = ENTRIES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
links AS (SELECT DISTINCT j AS source, i AS node FROM g),
reached AS (
  SELECT node AS a, node AS b FROM (SELECT i AS node FROM g UNION SELECT j FROM g)
  UNION
  SELECT r.a, l.node FROM reached r JOIN links l ON l.source = r.b)
SELECT x.a AS node, min(x.b) AS "group" FROM reached x JOIN reached y ON x.a = y.b AND x.b = y.a GROUP BY x.a
"""
SIMILAR_READERS_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS f FROM rating_lines),
e AS (
  SELECT CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS reader,
         CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS work,
         sum(CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS score
  FROM f GROUP BY ALL),
d AS (
  SELECT reader, work, score - avg(score) OVER r AS d FROM e WINDOW r AS (PARTITION BY reader)
  QUALIFY min(score) OVER r < max(score) OVER r),
n AS (SELECT reader, sqrt(sum(d * d)) AS n FROM d GROUP BY reader),
p AS (
  SELECT x.reader, y.reader AS other, sum(x.d * y.d) AS s FROM d x JOIN d y ON x.work = y.work AND x.reader <> y.reader
  GROUP BY ALL),
s AS (
  SELECT p.reader, other, round(s / a.n / b.n, 9) AS similarity
  FROM p JOIN n a ON a.reader = p.reader JOIN n b ON b.reader = other)
SELECT reader, row_number() OVER (PARTITION BY reader ORDER BY similarity DESC, other) AS rank, other, similarity
FROM s WHERE similarity > 0 QUALIFY rank <= 10
"""
RECOMMENDED_WORKS_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS f FROM rating_lines),
e AS (
  SELECT CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS reader,
         CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS work,
         sum(CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS score
  FROM f GROUP BY ALL),
d AS (SELECT reader, work, score - avg(score) OVER (PARTITION BY reader) AS d FROM e),
l AS (SELECT x.work, y.work AS other, sum(x.d * y.d) AS l FROM d x JOIN d y USING (reader) GROUP BY ALL),
v AS (SELECT reader, other AS work, round(sum(d * l), 6) AS value FROM d JOIN l USING (work) GROUP BY ALL)
SELECT reader, row_number() OVER (PARTITION BY reader ORDER BY value DESC, work) AS rank, work, value
FROM v ANTI JOIN e USING (reader, work) WHERE value > 0 QUALIFY rank <= 10
"""
FILTER_BY_TAG_SQL = ENTRIES_SQL + "SELECT i AS k, j AS idx, v FROM b"
PARTIAL_PRODUCTS_SQL = ENTRIES_SQL + "SELECT a.i, b.j, a.v * b.v AS v FROM a JOIN b ON a.j = b.i"
SUM_BY_CELL_SQL = ENTRIES_SQL + "SELECT i, j, sum(v) + 0.0 AS v FROM g GROUP BY i, j"
MATRIX_PRODUCT_SQL = ENTRIES_SQL + "SELECT i, j, v FROM ab"
SORT_BY_CELL_SQL = ENTRIES_SQL + "SELECT row_number() OVER (ORDER BY i, j) AS pos, i, j, v FROM ab"
ROW_SUMS_SQL = ENTRIES_SQL + "SELECT i AS key, sum(v) AS value FROM a GROUP BY i"
TRANSPOSE_SQL = ENTRIES_SQL + "SELECT j AS i, i AS j, v FROM a"
SYMMETRIZE_SQL = ENTRIES_SQL + (
    "SELECT i, j, sum(v) + 0.0 AS v FROM (SELECT i, j, v FROM g UNION ALL SELECT j, i, v FROM g) GROUP BY i, j"
)
MATRIX_VECTOR_SQL = ENTRIES_SQL + (
    "SELECT a.i, sum(a.v * vec.v) + 0.0 AS value FROM a JOIN vec ON a.j = vec.i GROUP BY a.i"
)
CHAIN_PRODUCT_SQL = ENTRIES_SQL + (
    "SELECT ab.i, c.j AS l, sum(ab.v * c.v) + 0.0 AS v FROM ab JOIN c ON ab.j = c.i GROUP BY ab.i, c.j"
)
GRAM_SQL = ENTRIES_SQL + (
    "SELECT x.j AS j1, y.j AS j2, sum(x.v * y.v) + 0.0 AS v FROM b x JOIN b y ON x.i = y.i GROUP BY x.j, y.j"
)
SQUARE_SQL = ENTRIES_SQL + (
    "SELECT x.i, y.j, sum(x.v * y.v) + 0.0 AS v FROM g x JOIN g y ON x.j = y.i GROUP BY x.i, y.j"
)
SUMMARY_SQL = ENTRIES_SQL + (
    "SELECT matrix, CAST(sum(e) AS BIGINT) AS entries, count(*) AS cells, count(DISTINCT i) AS rows, "
    "count(DISTINCT j) AS cols, sum(s) AS total, sqrt(sum(s * s)) AS frobenius FROM "
    "(SELECT matrix, i, j, count(*) AS e, sum(v) AS s FROM entries GROUP BY matrix, i, j) GROUP BY matrix"
)
DUPLICATE_CELLS_SQL = ENTRIES_SQL + (
    "SELECT matrix, i, j, count(*) AS entries, sum(v) AS v FROM entries GROUP BY matrix, i, j HAVING count(*) >= 2"
)
ZERO_CELLS_SQL = ENTRIES_SQL + "SELECT i, j FROM ab WHERE v = 0"
FANOUT_SQL = ENTRIES_SQL + (
    "SELECT l.k, l.n AS left, r.n AS right, l.n * r.n AS products FROM "
    "(SELECT j AS k, count(*) AS n FROM a GROUP BY j) l JOIN (SELECT i AS k, count(*) AS n FROM b GROUP BY i) r USING (k)"
)
CELL_TEXT_SQL = ENTRIES_SQL + (
    "SELECT CAST(i AS VARCHAR) || ' ' || CAST(j AS VARCHAR) || ' ' || chr(9) || CAST(v AS VARCHAR) AS value FROM ab"
)
SORTED_CELL_TEXT_SQL = ENTRIES_SQL + (
    "SELECT row_number() OVER (ORDER BY i, j) AS pos, "
    "CAST(i AS VARCHAR) || ' ' || CAST(j AS VARCHAR) || ' ' || chr(9) || CAST(v AS VARCHAR) AS value FROM ab"
)

# Malformed lines of every matrix with the first failing check: too few fields, then a row
# or column that is not a signed 64-bit integer, then a value that is not a number.
MALFORMED_LINES_SQL = r"""
WITH f AS (SELECT matrix, path, line, string_split(rtrim(line, ','), ',') AS p FROM coo_lines),
t AS (
  SELECT matrix, path, line, len(p) AS nf,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
  FROM f),
r AS (
  SELECT matrix, path, line,
    CASE WHEN nf < 3 THEN 'fields'
         WHEN NOT regexp_full_match(a, '[+-]?[0-9]+') OR TRY_CAST(a AS BIGINT) IS NULL THEN 'row'
         WHEN NOT regexp_full_match(b, '[+-]?[0-9]+') OR TRY_CAST(b AS BIGINT) IS NULL THEN 'column'
         WHEN NOT regexp_full_match(c, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') THEN 'value'
    END AS reason
  FROM t)
SELECT matrix, path, line, reason FROM r WHERE reason IS NOT NULL
"""
