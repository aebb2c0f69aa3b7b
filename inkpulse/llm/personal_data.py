"""Personal data in documents, and the terms that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern.
These are the protected entities. Other terms can reveal them: a name that
stands in the texts with one address again and again and hardly anywhere else
says whose address it is, also in a text that does not give the address. How much a term reveals is estimated from the whole corpus as
the pointwise mutual information of term and entity, in proportion to the
information content of the entity: 1 if the term always and only occurs with
it, 0 if they are independent. Terms at or above a threshold are removed too,
wherever they occur.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.llm.storage import corpus_table, saved

# What each kind looks like. Possessive quantifiers and the conditions on what
# stands before a match keep the time linear without changing any match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")
# A character that each kind must hold: far faster to look for than the pattern.
MARKS = ("@", ".", "", "+")
TERM = "term"

LETTER = r"[\p{L}\p{M}\p{N}_]"
TERM_PATTERN = LETTER + "{2,}"
SPAN = "array<struct<start:int,`order`:int,`end`:int,kind:string,value:string>>"


def matches(text: Column, pattern: Column, order: int, kind: str, mark: str = "") -> Column:
    """All leftmost, non-overlapping matches of a pattern with their places in code points.

    Texts without the mark are known to have none.
    """
    between = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, hit: Column) -> Column:
        begin = done["at"] + F.length(hit["before"])
        end = begin + F.length(hit["value"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), hit["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPAN).alias("spans"))

    pairs = F.transform(hits, lambda value, i: F.struct(F.get(between, i).alias("before"), value.alias("value")))
    has_any = F.contains(text, F.lit(mark)) & F.regexp_like(text, pattern)
    return F.when(has_any, F.aggregate(pairs, start, add, lambda done: done["spans"])).otherwise(F.array().cast(SPAN))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def pattern_spans(text: Column) -> Column:
    """Spans of the four kinds in a text, by start and then kind."""
    email, ip, card, phone = (
        matches(text, F.lit(p), i, kind, mark)
        for i, (kind, p, mark) in enumerate(zip(KINDS, (EMAIL, IP, CARD, PHONE), MARKS))
    )
    return F.array_sort(F.concat(
        email,
        F.filter(ip, lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter(card, lambda s: passes_luhn(digits(s["value"]))),
        F.filter(phone, lambda s: F.length(digits(s["value"])).between(9, 15)),
    ))


def personal_data(docs: DataFrame, disclosure: float = 0.8, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Personal data and revealing terms of every document, and its text without them.

    Returns one row per input row: the id, base (spans of the four kinds),
    spans (base and revealing terms; structs of start, end, kind and value,
    code points, end exclusive) and sanitised, the text with personal data
    replaced by its kind in brackets and revealing terms left out; it is null
    where there is nothing to remove. Null texts count as empty.

    Terms are words of two or more letters and digits outside the personal data.
    A term must occur with the entity in texts that differ in more than a phrase
    around it, so copies of one text are no evidence. docs is read several times:
    save it first if it is costly to make.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.unhex(F.md5("text")))
    revealing = saved(_revealing_terms(texts, disclosure), "revealing-terms")
    if revealing.isEmpty():
        complete = _with_base(texts).withColumn("spans", F.col("base"))
    else:
        # Saved tables have a known size: Spark broadcasts small ones and leaves the texts where they are.
        found = saved(
            _with_base(texts).select("row", F.explode(_terms()).alias("term")).join(revealing, "term")
            .groupBy("row").agg(F.array_join(F.collect_set("term"), "|").alias("terms")),
            "terms-of-texts",
        )
        pattern = F.concat(F.lit(rf"(?iu)(?<!{LETTER})(?:"), "terms", F.lit(rf")(?!{LETTER})"))
        more = F.when(F.col("terms").isNotNull(), matches(_masked(), pattern, len(KINDS), TERM)).otherwise(F.array().cast(SPAN))
        complete = _with_base(texts.join(found, "row", "left")).withColumn("spans", F.array_sort(F.concat("base", more)))
    return complete.select(F.col("id").alias(id_column), "base", "spans",
                           F.when(F.size("spans") > 0, _sanitised()).alias("sanitised"))


def _with_base(texts: DataFrame) -> DataFrame:
    """Texts with their personal data. Finding it again costs less than a second copy of all texts on disk."""
    return texts.withColumn("base", pattern_spans(F.col("text")))


def _masked() -> Column:
    """The text with spaces in place of its personal data, as long as before."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        kept = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        blank = F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(done["at"], span["start"]), F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], kept, blank).alias("text"))

    masked = F.aggregate("base", start, add, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    return F.when(F.size("base") > 0, masked).otherwise(text)


def _terms() -> Column:
    """The different terms of a text in the order of their first places."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_masked()), F.lit(TERM_PATTERN), F.lit(0)))


def _revealing_terms(texts: DataFrame, disclosure: float) -> DataFrame:
    """Terms that give an entity away. Texts are known by their hash (row), so equal ones are one text."""
    places = saved(
        _with_base(texts).select("row", F.explode(F.array_distinct(F.transform("base", lambda s: F.lower(s["value"])))).alias("entity")),
        "entity-places",
    )
    # What occurs in a single text has no second one as evidence. Entities that are always
    # together, as in copies of a list, have the same terms: one stands for all.
    of_entity = saved(
        places.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"),
                                     F.sum(F.xxhash64("row").cast("decimal(20,0)")).alias("rows"))
        .filter("with_entity > 1").groupBy("with_entity", "rows").agg(F.min("entity").alias("entity")),
        "entities",
    )
    if of_entity.isEmpty():
        return of_entity.select(F.col("entity").alias("term"))
    entities = places.join(of_entity, "entity").groupBy("row", "entity").agg(F.count(F.lit(1)).alias("copies"))
    entities = saved(entities, "entity-texts")
    # The words of each text are written once, however many entities it has.
    known = saved(
        _with_base(texts.join(entities.select("row").distinct(), "row", "left_semi"))
        .select("row", _terms().alias("words")).dropDuplicates(["row"]),
        "entity-words",
    )
    candidates = saved(
        entities.join(known, "row").select("row", "entity", "copies", F.explode("words").alias("term"))
        .groupBy("entity", "term").agg(F.sum("copies").alias("both"), F.min("row").alias("first")).filter("both > 1"),
        "term-candidates",
    )
    # While the candidates are small enough to broadcast, Spark drops all other words before the
    # shuffle; beyond that, one row per word and task is moved.
    of_term = (
        _with_base(texts).select(F.explode(_terms()).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
        .join(candidates.select("term").distinct(), "term", "left_semi")
    )
    total = F.log(F.lit(float(texts.count())))
    information = total - F.log("with_entity")
    mutual = F.log("both") + total - F.log("with_entity") - F.log("with_term")
    telling = saved(
        candidates.join(of_entity, "entity").join(of_term, "term")
        .filter((information > 0) & (mutual >= F.lit(disclosure) * information))
        .groupBy("entity", "first").agg(F.collect_list("term").alias("terms")),
        "telling-terms",
    )
    # Copies of one text are all like the first; if any text is not, there are two independent ones.
    compared = (
        entities.join(telling, "entity").filter(F.col("row") != F.col("first"))
        .groupBy("row", "first").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    )
    firsts = known.select(F.col("row").alias("first"), F.col("words").alias("known"))
    return (
        compared.join(known, "row").join(firsts, "first")
        .select("words", "known", F.explode(F.array_intersect("terms", "words")).alias("term"))
        .filter(_differs()).select("term").distinct()
    )


def _differs() -> Column:
    """Whether a text says mostly other things than a known one, apart from the phrase around the term that both share.

    A tenth of its words must be new, so a changed word or two at the end of a copy do not count.
    """
    at = F.array_position("words", F.col("term")).cast("int")
    new = F.transform("words", lambda word: ~F.array_contains("known", word))
    before = F.array_position(F.reverse(F.slice(new, F.lit(1), at)), F.lit(True)).cast("int")
    after = F.array_position(F.slice(new, at, F.size("words")), F.lit(True)).cast("int")
    # From the nearest new word on, each side is outside the phrase.
    outside = F.when(before > 0, at - before + 1).otherwise(0) + F.when(after > 0, F.size("words") - at - after + 2).otherwise(0)
    fresh = F.size(F.array_except("words", "known"))
    return (2 * fresh > outside) & (10 * fresh >= F.size("words"))


def _sanitised() -> Column:
    """The text with each span replaced; of overlapping spans the first stands for all."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        mark = F.when(span["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        kept = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["text"], kept, mark)).otherwise(done["text"]).alias("text"))

    return F.aggregate("spans", start, add, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))


def span_list(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(corpus_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))
