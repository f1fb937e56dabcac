"""Remove lines that appear on many sites, such as menus, banners and licence notices.

Lines are judged by distinct site count rather than frequency, since one site may repeat its own
content any number of times. A HyperLogLog sketch per line estimates that count. Sketches are merged
map-side, so even a line that appears on every page shuffles only one small sketch per task. Only
lines whose estimate is too close to the threshold to be reliable are counted exactly.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName, as_column
from wardveil.llm.corpus import (
    KEY,
    KeyedCorpus,
    Workspace,
    fingerprint,
    key_columns,
    let,
)
from wardveil.operators.joins import lookup_join

_LINE_PADDING = " \t\v\f\r"

# Estimates within this many standard errors of the threshold fall back to an exact count.
_STANDARD_ERRORS = 8


def _line_occurrences(docs: DataFrame, site: ColumnOrName) -> DataFrame:
    """Return one row per non-blank line, with its location and its fingerprint as ``line``."""
    site_docs = docs.select(
        *key_columns(), as_column(site).cast("string").alias("site"), "text"
    )
    lines = site_docs.select(
        *KEY, "site", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(_LINE_PADDING))
    return lines.filter(trimmed != "").withColumn("line", fingerprint(trimmed))


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int, workspace: Workspace
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites. ``counted`` flags an exact count."""
    margin = min_sites * _STANDARD_ERRORS * 1.04 / sqrt(2**sketch_bits)
    with_site = occurrences.filter("site is not null")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), sketch_bits))
    candidates = workspace.keep(
        with_site.groupBy("line")
        .agg(estimate.alias("sites"), F.count("*").alias("times"))
        .filter((F.col("times") >= min_sites) & (F.col("sites") >= min_sites - margin))
        .select("line", (F.col("sites") < min_sites + margin).alias("counted"))
    )
    borderline = lookup_join(
        with_site, candidates.filter("counted"), "line", [*KEY, "line_no"], "inner"
    )
    exact = borderline.groupBy("line", "counted").agg(
        F.count_distinct("site").alias("sites")
    )
    return candidates.filter("not counted").union(
        exact.filter(F.col("sites") >= min_sites).drop("sites")
    )


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove every occurrence of each line that appears on at least ``min_sites`` distinct sites.

    Lines are split on line feeds and trimmed before comparison. Blank lines are preserved. Each
    sketch has ``2 ** sketch_bits`` registers; fewer registers mean more exact counting.

    Returns all rows and columns, with ``text`` cleaned, plus ``n_lines`` (before removal) and
    ``n_removed``, which overwrite any columns of those names. Null text stays null and has zero
    lines; empty text has one. Rows with a null site are cleaned but do not affect site counts.
    Duplicate rows are all returned and do not increase site counts. IDs may be null or duplicated.
    """
    spark = docs.sparkSession
    corpus = KeyedCorpus(docs)
    with Workspace(spark) as workspace:
        occurrences = workspace.keep(_line_occurrences(docs, site))
        boilerplate = workspace.keep(
            find_boilerplate_lines(occurrences, min_sites, sketch_bits, workspace)
        )
        lines_to_remove = Workspace(spark).keep(
            lookup_join(
                occurrences, boilerplate, "line", [*KEY, "line_no"], "left_semi"
            )
            .groupBy(*KEY)
            .agg(F.collect_set("line_no").alias("cut"))
        )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "cut"
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    lines = F.split("text", "\n")
    return corpus.restore(
        corpus.rows.join(lines_to_remove, KEY, "left"),
        {
            "text": F.when(F.isnull("cut"), F.col("text")).otherwise(
                let(lines, rebuild_text)
            ),
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"),
            "n_removed": F.coalesce(F.array_size("cut"), F.lit(0)).cast("bigint"),
        },
    )
