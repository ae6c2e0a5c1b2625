"""Secrets in documents, with weak candidates confirmed by what stands near them.

Patterns find assigned passwords and tokens, access keys and long hex strings.  Other credentials
come in parts: an identifier such as a user name, a secret that looks random, and often the address
it is for.  Each part alone is common in harmless text.  The parts are joined by position within a
document, and a weak candidate is reported only if the parts that complete it lie in its scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between a candidate and the parts that complete it.
SCOPE = 200

_VALUE = r"[A-Za-z0-9+/_.=-]+"
#: Kind, pattern, group that holds the value, and the value's least length.
STRONG = [
    ("assign", rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE})""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Parts of credentials.  A random secret mixes small letters, capitals and digits; a short one is named as such.
PARTS = [
    ("identifier",
     rf"""(?i:\b(?:user(?:name)?|login|account|client_?id|key_?id))["']?\x20?[:=]\x20?["']?({_VALUE})""", 1, 3),
    ("endpoint", r"""(?i:\b(?:https?|ftps?|ssh|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://)([^\s"'<>]+)""", 1, 4),
    ("random", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])"
               r"(?=[A-Z0-9+/_=-]*+[a-z])([A-Za-z0-9+/_=-]{20,}+)", 1, 20),
    ("short", r"""(?i:\b(?:pass|pwd|pw|key|auth))["']?\x20?[:=]\x20?["']?([^\s"'<>]{6,}+)""", 1, 6),
]
KINDS = ("assign", "access", "hex", "random", "short")
_WEAK = ("random", "short")


def _matches(text: Column, pattern: str, group: int) -> Column:
    """(gap, size, value) of every match in order: characters since the last one, its own, and its value's."""
    return F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"))


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """The other columns of ``docs`` with ``pattern_spans`` and ``added_spans`` of the text.

    A span has a kind, first character and end (exclusive).  A candidate that looks random needs an identifier or an
    access key in its scope, a short one an endpoint as well.  Candidates that touch a pattern's span are not added.
    Null and empty texts have no spans; repeated rows agree; an empty table gives an empty result.  An input column
    with the name of a result column is replaced.
    """
    found = F.array_compact(F.array(*[
        F.when(F.col(text).rlike(pattern), F.struct(F.lit(kind).alias("kind"), F.lit(least).alias("least"),
                                                    _matches(F.col(text), pattern, group).alias("matches")))
        for kind, pattern, group, least in STRONG + PARTS]))
    # Row numbers hold only once written, so the scan ends in a checkpoint.
    scanned = (docs.withColumns({"_row": F.monotonically_increasing_id(), "_found": found})
               .drop(text, "pattern_spans", "added_spans").checkpoint())
    spans = _positions(scanned)
    strong = F.col("kind").isin([kind for kind, *_ in STRONG])
    added = _completed(spans.where(F.col("kind").isin(*_WEAK)), spans.where(~F.col("kind").isin(*_WEAK)), scope)
    shown = F.struct("start", "kind", "end")
    listed = (spans.where(strong).select("_row", shown.alias("span"), F.lit(True).alias("strong"))
              .union(added.select("_row", shown, F.lit(False)))
              .groupBy(F.col("_row").alias("_of"))
              .agg(*[F.array_sort(F.collect_list(F.when(F.col("strong") == by_pattern, F.col("span")))).alias(name)
                     for name, by_pattern in (("pattern_spans", True), ("added_spans", False))]))
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    return (scanned.join(listed, F.col("_row") == F.col("_of"), "left")
            .withColumns({name: F.coalesce(name, none) for name in ("pattern_spans", "added_spans")})
            .drop("_row", "_of", "_found"))


def _positions(scanned: DataFrame) -> DataFrame:
    """(_row, kind, start, end) of every match whose value is long enough."""
    each = (scanned.select("_row", F.explode("_found").alias("f"))
            .select("_row", "f.kind", "f.least", F.posexplode("f.matches").alias("place", "match")))
    until = F.sum(F.col("match.gap") + F.coalesce("match.size", F.lit(0))).over(
        Window.partitionBy("_row", "kind").orderBy("place"))
    return (each.withColumn("end", until.cast("int"))
            .where("match.value >= least")
            .select("_row", "kind", (F.col("end") - F.col("match.size")).alias("start"), "end"))


def _completed(weak: DataFrame, parts: DataFrame, scope: int) -> DataFrame:
    """The weak candidates whose scope holds the parts that complete them.

    Both sides are dealt into bins of ``scope`` characters, so only neighbours meet.
    """
    first, last = F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope)
    weak = weak.withColumn("bin", F.explode(F.sequence(first, last)))
    parts = parts.select(F.col("_row").alias("_of"), F.col("kind").alias("part"), F.col("start").alias("from"),
                         F.col("end").alias("to"),
                         F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor((F.col("end") - 1) / scope)))
                         .alias("_bin"))
    near = (F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope)
    touched = (F.col("from") < F.col("end")) & (F.col("to") > F.col("start"))
    return (weak.join(parts, (F.col("_row") == F.col("_of")) & (F.col("bin") == F.col("_bin")) & near)
            .groupBy("_row", "kind", "start", "end")
            .agg(F.bool_or(F.col("part").isin("identifier", "access")).alias("named"),
                 F.bool_or(F.col("part") == "endpoint").alias("placed"),
                 F.bool_or(touched & F.col("part").isin([kind for kind, *_ in STRONG])).alias("known"))
            .where((F.col("kind") == "random") & F.col("named") & ~F.col("known")
                   | (F.col("kind") == "short") & F.col("named") & F.col("placed") & ~F.col("known")))
