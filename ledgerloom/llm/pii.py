"""Personal data in texts: fixed formats, and identifiers found by contexts learned from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: Formats that mark personal data by themselves.  Quantifiers that cannot give back
#: characters, and starts tied to the front of a run, keep long runs of digits or letters linear.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser formats of the same kinds: they count only after words that introduce such data.
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]*+[A-Za-z0-9]?+",
    "ip": r"(?<![0-9A-Fa-f:.])(?:[0-9A-Fa-f]{1,4}+:){3,7}+[0-9A-Fa-f]{1,4}+",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}(?![0-9A-Za-z])",
    # 7 to 15 digits, in one run or with signs between them: countries group them in many ways.
    "phone": r"(?<![0-9A-Za-z+.-])[(]?(?:[0-9]{7,15}+|[0-9](?:[ ().-]{0,3}+[0-9]){6,14})(?![0-9A-Za-z]|[.-][0-9])",
}

#: A sign that every match of a format holds, if not a digit; texts without it aren't searched for the format.
NEEDED = {"base_email": "@", "loose_email": "@", "loose_ip": ":"}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    digits = F.reverse(_digits(match))
    at = lambda i: F.substr(digits, i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, at(i)).otherwise(at(i) * 2 - F.when(at(i) > 4, 9).otherwise(0))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + doubled(i))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")
    if kind == "card":
        return _luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


#: Characters before a span in which its context is looked for.
CONTEXT_WIDTH = 60


def _matches(kind: str, found: Column, gaps: Column, base: bool) -> Column:
    """Array of structs (start, rank, end, kind, value, context, base) in code points.

    The text between matches gives their places; its last two words within ``CONTEXT_WIDTH``
    characters, lower-cased and with digits as 0, are the context.
    """
    pairs = F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("value")), F.lit(1), F.size(found))
    lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"]))
    ends = F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.concat(
        done, F.array(F.coalesce(F.element_at(done, -1) + n, F.lit(0)))))

    def spot(pair: Column, end: Column) -> Column:
        context = F.regexp_extract(F.lower(F.regexp_replace(F.right(pair["gap"], F.lit(CONTEXT_WIDTH)), "[0-9]", "0")),
                                   r"(\S+\s+\S+)\s*$", 1)
        return F.struct((end - F.length(pair["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["value"].alias("value"), context.alias("context"), F.lit(base).alias("base"))

    rows = F.zip_with(pairs, F.slice(ends, F.lit(2), F.size(found)), spot).cast(
        "array<struct<start:int,rank:int,end:int,kind:string,value:string,context:string,base:boolean>>")
    return F.filter(rows, lambda r: _valid(kind, r["value"])) if base else rows


def _all_matches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text_hash`` and the matches of all fixed (``base``) and looser (``loose``) formats.

    Each step has columns of its own: functions over arrays would otherwise search the whole
    text anew wherever they mention the matches.  Texts are split only where something was found.
    """
    formats = {f"{name}_{k}": patterns[k] for name, patterns in (("base", FORMATS), ("loose", LOOSE)) for k in KINDS}
    none = F.array().cast("array<string>")
    body = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    found = body.select("key", "body", *[
        F.when(F.col("body").rlike(NEEDED.get(f, "[0-9]")), F.regexp_extract_all("body", F.lit(p), F.lit(0))).otherwise(none).alias(f)
        for f, p in formats.items()])
    split = found.select("key", F.xxhash64("body").alias("text_hash"), *formats, *[
        F.when(F.size(f) > 0, F.split("body", p, -1)).otherwise(none).alias(f"{f}_gaps") for f, p in formats.items()])
    spots = {name: F.concat(*[_matches(k, F.col(f"{name}_{k}"), F.col(f"{name}_{k}_gaps"), name == "base") for k in KINDS])
             for name in ("base", "loose")}
    return split.select("key", "text_hash", F.array_sort(spots["base"]).alias("base"), spots["loose"].alias("loose"))


def _apart(mentions: DataFrame) -> DataFrame:
    """Leave out loose spans that overlap one of a fixed format."""
    text = Window.partitionBy("key", "text_hash").orderBy("m.start", "m.end")
    before = F.max(F.when(F.col("m.base"), F.col("m.end"))).over(text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("m.base"), F.col("m.start"))).over(text.rowsBetween(1, Window.unboundedFollowing))
    met = F.coalesce(before > F.col("m.start"), F.lit(False)) | F.coalesce(after < F.col("m.end"), F.lit(False))
    return mentions.withColumn("met", met).where("m.base or not met").drop("met")


def _learned(mentions: DataFrame, rounds: int, support: int, trust: float) -> DataFrame:
    """Contexts (kind, context, score) that introduce personal data of a kind.

    Contexts and the values seen after them form a graph.  Base values start at 1.  In each
    round a context scores the mean of its distinct values, if at least ``support`` of them
    are sure, and a value takes its best trusted context's score.
    """
    pairs = cut_lineage(mentions.where("context != ''").groupBy("kind", "context", "value")
                        .agg(F.max("base").cast("double").alias("seed")))
    sure = pairs.withColumn("score", F.col("seed"))
    for turn in range(rounds):
        contexts = sure.groupBy("kind", "context").agg(
            F.avg("score").alias("trust"), F.sum(F.when(F.col("score") >= trust, 1).otherwise(0)).alias("sure")
        ).where((F.col("trust") >= trust) & (F.col("sure") >= support)).drop("sure")
        if turn < rounds - 1:
            values = pairs.join(contexts, ["kind", "context"]).groupBy("kind", "value").agg(F.max("trust").alias("best"))
            sure = pairs.join(values, ["kind", "value"], "left").withColumn(
                "score", F.greatest("seed", F.coalesce("best", F.lit(0.0)))).drop("best")
    return contexts


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", *, rounds: int = 3, support: int = 5,
                       trust: float = 0.6) -> DataFrame:
    """Return ``key``, ``text_hash`` and two sorted arrays of spans for every row.

    ``base`` holds the spans of fixed formats: e-mail and IP addresses, card numbers with a
    right check digit, and international phone numbers.  ``spans`` adds looser forms that
    follow two words which mostly introduce such data elsewhere; see ``_learned``.  A span
    has ``start``, ``end`` (code points, end exclusive), ``kind`` and more.  Null and empty
    texts have no spans; null keys and repeated rows are returned as they came.
    """
    rows = cut_lineage(_all_matches(docs, key, text))
    mentions = cut_lineage(_apart(rows.select("key", "text_hash", F.explode(F.concat("base", "loose")).alias("m"))).select(
        "key", "text_hash", "m", "m.kind", "m.context", "m.value", "m.base"))
    more = (mentions.where("not base").join(_learned(mentions, rounds, support, trust), ["kind", "context"])
            .groupBy("key", "text_hash").agg(F.collect_set("m").alias("more"))
            .withColumnsRenamed({"key": "its_key", "text_hash": "its_hash"}))
    return (rows.join(more, F.col("key").eqNullSafe(F.col("its_key")) & (F.col("text_hash") == F.col("its_hash")), "left")
            .select(F.col("key").alias(key), "text_hash", "base", F.array_sort(
                F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).alias("spans")))


def count_of(kind: str, spans: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def describe(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """Replace every span by its kind in square brackets; all columns stay, null texts too.

    Of overlapping spans the first one names the gap and all their characters go.
    """
    found = find_personal_data(docs, key, text, **how).where("size(spans) > 0").select(
        F.col(key).alias("its_key"), F.col("text_hash").alias("its_hash"), "spans").dropDuplicates(["its_key", "its_hash"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(key).alias("key"), F.col(text).alias("whole"))
    whole = F.col("whole")

    # Where the text goes on after each span, with 0 in front; a span that starts before that gives nothing more.
    ends = F.aggregate(F.transform("spans", lambda s: s["end"]), F.array(F.lit(0)), lambda done, end: F.concat(
        done, F.array(F.coalesce(F.greatest(F.element_at(done, -1), end), F.lit(0)))))
    parts = F.zip_with("spans", F.slice(F.col("ends"), F.lit(1), F.size("spans")), lambda s, at: F.when(
        s["start"] >= at, F.concat(F.substr(whole, at + 1, s["start"] - at), F.lit("["), s["kind"], F.lit("]"))))
    clean = F.concat(F.array_join(parts, ""), F.substr(whole, F.element_at("ends", -1) + 1))
    joined = rows.join(found, F.col("key").eqNullSafe(F.col("its_key")) & (F.xxhash64(whole) == F.col("its_hash")), "left").withColumn("ends", ends)
    return joined.select(*[F.when(F.col("spans").isNull(), whole).otherwise(clean).alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
                           for c in docs.columns])
