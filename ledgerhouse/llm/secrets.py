"""Secret scan of whole texts, linking the parts of multipart credentials."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.spans import apart, found
from ledgerhouse.llm.tables import read_corpus, saved

# Kinds in the order in which spans of one start are listed. The first three
# are secrets by themselves, the others only beside what completes them.
KINDS = ["assign", "access", "hex", "identifier", "key", "endpoint"]
ASSIGN, ACCESS, HEX, IDENTIFIER, KEY, ENDPOINT = range(6)

_SET = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN = r"A-Za-z0-9+/_=-"
PATTERNS = {
    # kind: pattern, group whose length counts, least length
    ASSIGN: (r"((?i:password|passwd|secret|token|api_?key))" + _SET + r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    ACCESS: (r"AKIA[A-Z0-9]{16,}", 0, 20),
    HEX: (r"[0-9a-f]{24,}", 0, 24),
    IDENTIFIER: (r"(?i:access_key_id|client_id|username|user|login)" + _SET + r"([A-Za-z0-9@._-]+)", 1, 3),
    # A long token with upper case, lower case and digits; looked at once, from its first character.
    KEY: (
        rf"(?<![{_TOKEN}])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[{_TOKEN}]{{32,}}",
        0,
        32,
    ),
    ENDPOINT: (r"\b[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\x00-\x20\"'<>]+", 0, 6),
}


def _near(parts: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """``parts`` with one of ``others`` at most ``reach`` characters away in the same text.

    An interval join: every text is cut into scopes of ``reach`` characters, a
    part is looked up in its own and the two beside it. Each part comes out once.
    """
    scope = F.floor(F.col("span.start") / reach)
    asked = parts.withColumn("scope", F.explode(F.array(scope - 1, scope, scope + 1)))
    there = others.select(
        F.col("row").alias("_row"),
        scope.alias("_scope"),
        F.col("span.start").alias("_start"),
    )
    close = F.abs(F.col("span.start") - F.col("_start")) <= reach
    same = (F.col("row") == F.col("_row")) & (F.col("scope") == F.col("_scope")) & close
    return asked.join(there, same, "left_semi").select("row", "span").distinct()


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def scan(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Secrets in each text: doc_id, ``base`` and ``linked`` arrays of (start, kind, end).

    ``base`` holds assignments of passwords and keys, cloud access ids and long
    hex strings. Account names, random-looking tokens and endpoint addresses are
    weak by themselves: ``linked`` has those that complete a credential, i.e. a
    name with a secret within ``reach`` characters, a token with a name or access
    id, an endpoint with both. Positions are code points, ends exclusive.

    One row comes out per row of ``docs``; NULL and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    spans = {kind: found(text, pattern, kind, group, least) for kind, (pattern, group, least) in PATTERNS.items()}
    base = F.concat(spans[ASSIGN], spans[ACCESS], spans[HEX])
    weak = F.concat(spans[IDENTIFIER], spans[KEY], spans[ENDPOINT])
    scanned = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), base.alias("base"), weak.alias("weak"))
    # A weak candidate inside a base span is that secret, not a part of another.
    scanned = saved(scanned.withColumn("weak", apart(F.col("weak"), F.col("base"))), "secret_spans")

    parts = scanned.where(F.size("weak") > 0).select("row", F.explode(F.concat("base", "weak")).alias("span"))
    of = lambda *kinds: parts.where(F.col("span.kind").isin(*kinds))
    names, secrets = of(ACCESS, IDENTIFIER), of(ASSIGN, HEX, KEY)
    linked = [
        _near(of(IDENTIFIER), secrets, reach),
        _near(of(KEY), names, reach),
        _near(_near(of(ENDPOINT), names, reach), secrets, reach),
    ]
    by_text = reduce(DataFrame.unionAll, linked).groupBy("row").agg(F.collect_list("span").alias("linked"))
    return scanned.join(by_text, "row", "left").select(
        "doc_id", "base", F.coalesce("linked", F.filter("base", lambda _: F.lit(False))).alias("linked")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return scan(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        count(ASSIGN).alias("n_assign"),
        count(ACCESS).alias("n_access"),
        count(HEX).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "linked")).alias("spans"),
    )
