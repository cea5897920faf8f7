"""Secrets in texts: credential patterns, and weak parts that only count together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.texts import row_key

#: The looks ahead and behind change no match; they spare the search most of the places in a text.
ASSIGN = r"""(?=[PSTApsta])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Credentials that are reported on their own: pattern, and what a match needs besides.
STRONG = {
    "assign": (ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 6),
    "access": (ACCESS, lambda hit: F.length(hit) >= 20),
    "hex": (HEX, lambda hit: F.length(hit) >= 24),
}
#: Parts that are harmless alone: an account name, a service address, an unnamed key.
WEAK = {
    "endpoint": r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s\"'<>]{4,}",
    "account": r"""(?=[ULACulac])(?i:username|user_?id|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}""",
    "opaque": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
}
#: A blank line ends a scope. Strong patterns come first, so weak parts never lie inside a strong one.
BREAK = r"\n[\x20\t\r]*\n"
PARTS = "|".join([BREAK, ASSIGN, ACCESS, HEX, WEAK["endpoint"], WEAK["account"], WEAK["opaque"]])
#: Texts without any weak part need no search for all parts.
ANY_WEAK = "://|" + WEAK["account"] + "|" + WEAK["opaque"]
#: What each kind can stand for in a set of credentials.
ROLES = {"access": "name", "account": "name", "assign": "key", "hex": "key", "opaque": "key", "endpoint": "place"}
KINDS = [*STRONG, *WEAK]


def matches(text: Column, kind: str, pattern: str, test: str | None = None) -> Column:
    """An array with each match of a pattern, its number, and the characters since the match before.

    ``test`` is a simpler pattern that every text worth searching has.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), x["gap"].alias("gap"), x["hit"].alias("hit")))
    return F.when(text.rlike(test or pattern), F.filter(zipped, lambda x: x["hit"].isNotNull()))


def weak_kind(hit: Column) -> Column:
    """Which part a match of PARTS is: a break, a weak kind, or null for a strong one or a plain long word."""
    mixed = hit.rlike("[0-9]") & hit.rlike("[A-Z]") & hit.rlike("[a-z]")
    return (F.when(hit.rlike(f"^{BREAK}$"), "break")
            .when(hit.rlike(f"^(?:{ASSIGN}|{ACCESS}|{HEX})$"), None)
            .when(hit.rlike(f"^{WEAK['endpoint']}$"), "endpoint")
            .when(hit.rlike(f"^{WEAK['account']}$"), "account")
            .when(mixed, "opaque"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """The credential spans of each text, as an array ``found`` of (start, order, kind, end).

    Strong kinds (a named secret, an access key id, a long hex string) are
    always reported. Weak parts are reported only next to what completes them,
    in the same paragraph and with at most ``reach`` characters between: an unnamed key
    beside an account, access key id or address; an account beside a key; an
    address beside both. This interval join runs as running extremes over the parts
    in text order, so its work grows with the parts, not with their pairs.

    Positions count code points; ends are exclusive. A null text counts as
    empty. One row per row of ``docs``; rows equal in id and text get the same
    result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    none = F.array().cast("array<struct<kind:string,number:int,gap:int,hit:string>>")
    arrays = [matches(text, kind, pattern) for kind, (pattern, _) in STRONG.items()] + [matches(text, "part", PARTS, ANY_WEAK)]
    # The row itself travels along, for texts without a match and for repeated rows. (An outer explode,
    # because Spark would search each text once more to test beforehand that the array isn't empty.)
    row = F.array(F.struct(F.lit("row").alias("kind"), F.lit(0).alias("number"), F.lit(0).alias("gap"),
                           F.lit("").alias("hit")))
    parts = (docs.select(row_key(id_col, text_col).alias("key"),
                         F.explode_outer(F.concat(row, *[F.coalesce(a, none) for a in arrays])).alias("part"))
             .select("key", "part.*").repartition("key")
             .groupBy("key", "kind", "number")
             .agg(F.first("gap").alias("gap"), F.first("hit").alias("hit"), F.count("*").alias("times")))

    in_text = Window.partitionBy("key", "kind").orderBy("number")
    spans = parts.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(in_text)).select(
        "key", "times", (F.col("end") - F.length("hit")).alias("start"), "end",
        F.when(F.col("kind") == "part", weak_kind(F.col("hit"))).when(
            reduce(lambda a, b: a | b, [(F.col("kind") == k) & ok(F.col("hit")) for k, (_, ok) in STRONG.items()])
            | (F.col("kind") == "row"), F.col("kind")).alias("kind")).where("kind is not null")

    scopes = spans.withColumn("scope", F.count(F.when(F.col("kind") == "break", 1)).over(
        Window.partitionBy("key").orderBy("start")))
    # Up to a part, the furthest end says whether an earlier one is near; from the end of the text, the least start.
    before = Window.partitionBy("key", "scope").orderBy("start")
    after = Window.partitionBy("key", "scope").orderBy(F.desc("start"))

    def is_near(role: str) -> Column:
        of_role = F.col("kind").isin([k for k in ROLES if ROLES[k] == role])
        return (F.coalesce(F.max(F.when(of_role, F.col("end"))).over(before) >= F.col("start") - reach, F.lit(False))
                | F.coalesce(F.min(F.when(of_role, F.col("start"))).over(after) <= F.col("end") + reach, F.lit(False)))

    has = {role: is_near(role) for role in ("name", "key", "place")}
    complete = (F.when(F.col("kind") == "opaque", F.col("name") | F.col("place"))
                .when(F.col("kind") == "account", F.col("key_near"))
                .when(F.col("kind") == "endpoint", F.col("name") & F.col("key_near"))
                .otherwise(F.col("kind") != "break"))
    linked = scopes.select("*", has["name"].alias("name"), has["key"].alias("key_near"),
                           has["place"].alias("place")).where(complete)
    order = F.array_position(F.lit(KINDS), F.col("kind"))
    span = F.when(F.col("kind") != "row", F.struct("start", order.alias("order"), "kind", "end"))
    found = linked.groupBy("key").agg(F.array_sort(F.collect_list(span)).alias("found"),
                                      F.max(F.when(F.col("kind") == "row", F.col("times"))).alias("times"))
    return found.select(F.col("key.id").alias(id_col), "found",
                        F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy")).drop("copy")


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
