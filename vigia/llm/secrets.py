"""Secrets in texts, and weak candidates that only count next to their counterparts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

_SCHEME = r"(?i:https?|jdbc|ftp|postgres|mysql|mongodb)://"

#: Kinds of findings in the order of their rank: (kind, part, pattern, group, least length).
#: Findings that are too short are dropped after the search, so they still hide what they cover.
STRONG = [
    (
        "assign",
        "secret",
        rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNED}([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", "secret", r"[0-9a-f]{16,}", 0, 16),
]
WEAK = [
    (
        "login",
        "identifier",
        rf"(?i:\b(?:client_?id|access_?key_?id|user_?name|user|login)){_ASSIGNED}[A-Za-z0-9_.@-]+",
        0,
        6,
    ),
    (
        "opaque",
        "secret",
        # The text of a link is no secret: it is found first, with an empty group.
        rf"{_SCHEME}[^\s\"'<>]*"
        r"|(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])(?=[A-Za-z+/_-]*[0-9])([A-Za-z0-9+/_-]{20,})",
        1,
        20,
    ),
    ("endpoint", "endpoint", rf"{_SCHEME}[A-Za-z0-9.-]+", 0, 10),
]
KINDS = STRONG + WEAK
LOGIN, OPAQUE = 3, 4


def _matches(text: Column, rank: int) -> Column:
    """What one pattern finds: its rank, number, the gap before it, its length and validity."""
    _, _, pattern, group, least = KINDS[rank]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    listed = F.transform(
        F.arrays_zip(
            F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"),
            found.alias("whole"),
            measured.alias("measured"),
        ),
        lambda m, at: F.struct(
            F.lit(rank).alias("rank"),
            at.alias("at"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("size"),
            (F.length(m["measured"]) >= least).alias("valid"),
        ),
    )
    return F.when(text.rlike(pattern), listed)


def _joined(spans: Column) -> Column:
    """Spans in order as kind:start:end, separated by commas."""
    kind = F.array(*[F.lit(name) for name, *_ in KINDS])
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", kind[s["rank"]], s["start"], s["end"])
        ),
        ",",
    )


def find_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", scope: int = 200
) -> DataFrame:
    """Credentials in every text, as spans in code points with exclusive ends.

    Strong findings (assigned values, access keys, long hexadecimal strings) always count. Weak
    candidates (logins, opaque strings, endpoints) count only if a complementary part starts
    or ends within ``scope`` characters: an opaque string needs an identifier or an endpoint,
    an identifier or endpoint needs a secret. Strong findings serve as such parts too. A weak
    candidate that overlaps a strong finding does not count, nor does an opaque string within a
    login or link, so nothing is its own counterpart.

    Returns one row per input row: the id, the number of each strong kind as n_<kind>,
    ``strong_spans`` and ``spans`` (all), both as ``kind:start:end`` by start, joined by commas.
    A null text counts as empty; repeated rows stay repeated; other columns are ignored.

    Candidates become rows ordered by position, and each is compared with the nearest part
    before and after it, so a text full of candidates costs no pairs.
    """
    text = F.coalesce(text_column, F.lit(""))
    hits = F.flatten(F.array_compact(F.array(*[_matches(text, rank) for rank in range(len(KINDS))])))
    key = ["id", "digest"]
    texts = (
        docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"), hits.alias("hits"))
        .groupBy(*key)
        .agg(F.first("hits").alias("hits"), F.count("*").alias("copies"))
    )
    upto = (
        Window.partitionBy(*key, "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        texts.select(*key, "copies", F.explode_outer("hits").alias("hit"))
        .select(*key, "copies", "hit.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
        .withColumn("start", F.col("end") - F.col("size"))
    )
    earlier = Window.partitionBy(*key).orderBy("start", "rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    later = Window.partitionBy(*key).orderBy(F.desc("start"), F.desc("rank")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def overlaps(rank: Column) -> Column:
        before = F.max(F.when(F.col("valid") & rank, F.col("end"))).over(earlier)
        after = F.min(F.when(F.col("valid") & rank, F.col("start"))).over(later)
        return F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))

    parts = F.array(*[F.lit(part) for _, part, *_ in KINDS])
    rank = F.col("rank")
    hidden = (rank >= len(STRONG)) & (overlaps(rank < len(STRONG)) | ((rank == OPAQUE) & overlaps(rank == LOGIN)))
    placed = placed.withColumn("valid", F.col("valid") & ~hidden).withColumn(
        "part", F.when(F.col("valid"), parts[rank])
    )

    def near(part: str) -> Column:
        before = F.max(F.when(F.col("part") == part, F.col("end"))).over(earlier)
        after = F.min(F.when(F.col("part") == part, F.col("start"))).over(later)
        return F.coalesce(F.col("start") - before <= scope, F.lit(False)) | F.coalesce(
            after - F.col("end") <= scope, F.lit(False)
        )

    linked = placed.select(
        "*",
        near("secret").alias("by_secret"),
        (near("identifier") | near("endpoint")).alias("by_other"),
    )
    strong = F.col("valid") & (F.col("rank") < len(STRONG))
    complete = F.when(F.col("part") == "secret", F.col("by_other")).otherwise(F.col("by_secret"))
    span = F.struct("start", "rank", "end")
    return (
        linked.groupBy(*key, "copies")
        .agg(
            *[F.count_if(strong & (F.col("rank") == i)).alias(f"n_{k[0]}") for i, k in enumerate(STRONG)],
            _joined(F.collect_list(F.when(strong, span))).alias("strong_spans"),
            _joined(F.collect_list(F.when(strong | (F.col("valid") & complete), span))).alias("spans"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            F.col("id").alias(id_column), *[f"n_{k[0]}" for k in STRONG], "strong_spans", "spans"
        )
    )
