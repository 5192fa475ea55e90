"""Find credentials in texts, and tell live ones from widely copied examples."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from foldwise.llm.lookup import written

#: The kinds whose matches always count, in the order that breaks ties: name, pattern, least length of
#: the secret part, and the group that is the secret part.
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    ("access", r"AKIA[A-Z0-9]+", 20, 0),
    ("hex", r"[0-9a-f]+", 24, 0),
)
#: Long words that mix capitals, small letters and digits, and long runs of digits with letters of one case: secrets
#: only if few owners share them.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
                    r"[A-Za-z0-9+/_=-]{24,}"
                    r"|(?<![A-Za-z0-9])(?:(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{24,}"
                    r"|(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{24,})(?![A-Za-z0-9])", 24, 0)
#: Least entropy of a run in one case, in bits per character; random hex digits have about 3.5.
LEAST_ENTROPY = 3.0
#: Finds quickly whether a text can hold any match of a kind that is long enough.
HINTS = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "access": r"AKIA[A-Z0-9]{16}",
         "hex": r"[0-9a-f]{24}", "opaque": OPAQUE[1]}


def _matches(text: Column, kind: str, pattern: str, least: int, group: int) -> Column:
    """All long enough matches of one kind, leftmost first, not overlapping: structs with code point offsets."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(match).alias("size"), match.alias("match")))
    span = "array<struct<start:int,rank:int,end:int,kind:string,secret:string>>"
    rank = [k for k, *_ in (*BASE_KINDS, OPAQUE)].index(kind)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        secret = F.regexp_extract(step["match"], pattern, group) if group else step["match"]
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + step["size"]).alias("end"),
                               F.lit(kind).alias("kind"), secret.alias("secret"))).cast(span)
        return F.struct((start + step["size"]).alias("at"), F.when(F.char_length(secret) >= least, F.concat(
            state["spans"], one)).otherwise(state["spans"]).alias("spans"))

    # The last gap has no match after it: its size is null, so it is left out before the sum.
    steps = F.filter(steps, lambda s: s["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
    return F.when(text.rlike(HINTS[kind]), F.aggregate(steps, start, add, lambda s: s["spans"])).otherwise(
        F.array().cast(span))


def _looks_random(word: Column) -> Column:
    """Whether a word mixes cases or has the character entropy of a key."""
    size, small = F.char_length(word), F.lower(word)

    def bits(character: Column) -> Column:
        share = (size - F.char_length(F.replace(small, character, F.lit("")))) / size
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    letters = F.array(*map(F.lit, string.ascii_lowercase + string.digits))
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, character: total + bits(character))
    return ((word != small) & (word != F.upper(word))) | (entropy >= LEAST_ENTROPY)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, folder: str, max_owners: int = 2, id: str = "doc_id", text: str = "text",
                 owner: str = "source", repository: str = "doc_id", max_repositories: int = 3) -> DataFrame:
    """Find the secrets of every whole text.

    Returns one row per input row: id, base (spans of BASE_KINDS), spans (those and the opaque words that look
    live, in text order), copied (spans of any kind whose secret is a widely copied example) and n_copied (their
    number). Every secret is counted over the whole corpus by distinct repositories and owners; it looks live
    while at most max_owners owners or at most max_repositories repositories hold it. Copies of one text count as
    one, for the first of their owners; texts of two words at most, such as a label and its key, count each, as they
    are equal wherever the key is pasted. Base spans stay in spans even if copied. Offsets count code points,
    the end is exclusive. A null text has no spans; null owners count as one owner. The secrets of rows without
    id are counted, but never reported as copied. folder is a new shared folder for the spans, which are read
    more than once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.col(repository).cast("string").alias("repository"),
                       F.when(body.rlike(r"\S\s+\S+\s+\S"), F.xxhash64(body)).otherwise(
                           F.xxhash64(F.col(owner), F.col(repository))).alias("copy"),
                       F.array_sort(F.concat(*[_matches(body, *k) for k in BASE_KINDS])).alias("base"),
                       F.filter(_matches(body, *OPAQUE), lambda s: _looks_random(s["secret"])).alias("opaque"))
    # An opaque word that a base span covers already is not reported twice.
    rows = written(rows.withColumn("opaque", F.filter("opaque", lambda a: ~F.exists("base", lambda b: (
        b["start"] < a["end"]) & (a["start"] < b["end"])))), folder)
    held = rows.select("id", "owner", "repository", "copy", F.explode(F.concat("base", "opaque")).alias("span"))
    # A full stop or padding after a secret belongs to it in some kinds only.
    held = held.withColumn("digest", F.sha2(F.rtrim("span.secret", F.lit(".=")), 256))
    holders = held.groupBy("digest", "copy").agg(F.min(F.struct("owner", "repository")).alias("first"))
    examples = (holders.select("digest", "first.*").groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
                .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
                .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
                .where((F.col("owners") > max_owners) & (F.col("repositories") > max_repositories)).select("digest"))
    copied = held.join(examples, "digest").groupBy("id").agg(F.collect_set("span").alias("shared"))
    none = F.array().cast(rows.schema["base"].dataType)
    return rows.join(copied, "id", "left").withColumn("shared", F.coalesce("shared", none)).select(
        F.col("id").alias(id), "base", F.array_sort(F.concat("base", F.array_except("opaque", "shared"))).alias("spans"),
        F.array_sort(F.array_intersect(F.concat("base", "opaque"), "shared")).alias("copied")).withColumn(
        "n_copied", F.size("copied"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, overlapping ones together, replaced by a mark."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        gap = span["start"] + 1 - state["at"]
        return F.struct(F.greatest(state["at"], span["end"] + 1).alias("at"), F.when(
            gap >= 0, F.concat(state["out"], text.substr(state["at"], gap), F.lit(mark))).otherwise(
            state["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, lambda s: F.concat(
        s["out"], text.substr(s["at"], F.char_length(text))))).otherwise(text)
