"""Find personal data, and the terms that give it away.

E-mail and network addresses, card and phone numbers are protected entities. A term that occurs in the same texts may
reveal one even when the entity itself is masked: a nickname, an account name. How strongly it does is estimated from
the whole corpus. Of the texts with the term, the share that has the entity too, against the entity's share of all
texts, is the information that the term discloses. Terms above the thresholds are reported and generalised wherever
they occur, as a text without the entity is where they give it away. Common words occur with many things, and disclose
nothing. Exact copies of a text count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.spans import SPAN, bind, count_kind, find_spans, replace_matches, span_list
from ratelake.llm.storage import Scratch, free_name, read_documents

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Letters and digits, joined by single other characters: a comma or bracket beside a term isn't part of it.
TERM = r"[\p{L}\p{M}\p{N}_]++(?:[^\p{L}\p{M}\p{N}_\x20\x09-\x0D\[\]][\p{L}\p{M}\p{N}_]++)*+"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Different texts in which a term occurs with the entity.
LEAST_TEXTS = 3
#: Share of the term's texts that have the entity, and information disclosed in bits.
LEAST_SHARE = 0.5
LEAST_BITS = 4.0
#: Tables of terms or texts up to this many rows are broadcast.
BROADCAST_ROWS = 500_000
#: The most frequent terms, about so many, are known to all tasks.
FREQUENT_TERMS = 100_000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column, group: Column | None = None) -> Column:
    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    def luhn(digits: Column) -> Column:
        values = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), lambda k: value(F.substr(digits, F.length(digits) - k, F.lit(1)), k))
        return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0

    return bind(_digits(match), lambda d: F.length(d).between(14, 19) & luhn(d))


def _is_ip(match: Column, group: Column | None = None) -> Column:
    return match.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")


def _is_phone(match: Column, group: Column | None = None) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _any(match: Column, group: Column | None = None) -> Column:
    return F.lit(True)


RULES = ((EMAIL, _any), (IP, _is_ip), (CARD, _is_card), (PHONE, _is_phone))


def _blanked(text: Column) -> Column:
    """``text`` with spaces in place of the entities, so that other words keep their positions."""
    for pattern, keep in RULES:
        text = replace_matches(text, pattern, keep, lambda m: F.repeat(F.lit(" "), F.length(m)))
    return text


def _broadcast_if_small(frame: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has few rows."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _frequent(occurs: DataFrame) -> DataFrame:
    """The most frequent terms, at most ``FREQUENT_TERMS``."""
    sizes = occurs.groupBy(F.floor(F.log2("with_term")).alias("power")).count().collect()
    least, total = 64, 0
    for row in sorted(sizes, reverse=True):
        total += row["count"]
        if total > FREQUENT_TERMS:
            break
        least = row.power
    return occurs.where(F.col("with_term") >= F.lit(2.0) ** least)


def _revealing_terms(found: DataFrame, scratch: Scratch) -> DataFrame:
    """``term``: the words that disclose an entity."""
    # One row stands for all copies of a text.
    first = found.groupBy("text_id").agg(F.min("row").alias("first"))
    copies = found.select("text_id", "row").join(first, "text_id").where("row <> first").select("row")
    texts = found.join(_broadcast_if_small(scratch.write(copies, "copies")), "row", "left_anti")
    total = texts.count()
    occurs = texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    occurs = scratch.write(occurs.where(F.col("with_term") >= LEAST_TEXTS), "occurs")

    held = texts.select("row", F.explode(F.array_distinct(F.transform("entities.value", F.lower))).alias("entity"))
    # Entities in the same texts disclose alike, so they are counted as one. None in more texts can reach LEAST_BITS.
    alike = held.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("row")).alias("texts"))
    alike = alike.where(F.col("with_entity").between(LEAST_TEXTS, int(total / 2**LEAST_BITS)))
    held = held.join(alike, "entity").groupBy("row").agg(F.collect_set(F.struct("texts", "with_entity")).alias("groups"))
    held = _broadcast_if_small(scratch.write(held, "held"))
    # Most words are frequent, and a term in many more texts than the entity can't reach LEAST_SHARE.
    frequent = F.broadcast(_frequent(occurs))
    together = (
        texts.select("row", "words").join(held, "row").select(F.explode("words").alias("term"), "groups").join(frequent, "term", "left")
        .select("term", "with_term", F.explode("groups").alias("group")).select("term", "with_term", "group.*")
        .where((F.coalesce("with_term", F.lit(0)) * LEAST_SHARE <= F.col("with_entity")))
        .groupBy("texts", "with_entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= LEAST_TEXTS)
    )
    share = F.col("both") / F.col("with_term")
    disclosed = together.join(occurs, "term").where(
        (share >= LEAST_SHARE) & (F.log2(share * F.lit(float(total)) / F.col("with_entity")) >= LEAST_BITS)
    )
    return scratch.write(disclosed.select("term").distinct(), "disclosed")


def find_personal_data(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text), ``entities`` and ``terms`` of each row of ``docs``, as spans.

    ``terms`` has every occurrence of a revealing term outside the entities, whether or not the text has the entity.
    A null text counts as empty. Rows with equal ``doc_id`` and text get the same spans.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    entities = F.concat(*(find_spans(F.col("text"), p, k, keep) for k, (p, keep) in enumerate(RULES)))
    rest = F.when(F.size("entities") > 0, _blanked(F.col("text"))).otherwise(F.col("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(rest), F.lit(TERM), F.lit(0)))
    found = scratch.write(
        docs.withColumn("entities", entities).select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("text").alias("text_id"),
            "entities",
            F.filter(words, lambda w: F.length(w) >= 3).alias("words"),
        ),
        "found",
    )
    disclosed = _broadcast_if_small(_revealing_terms(found, scratch))
    sought = (
        found.select(F.col("doc_id").alias("in_doc"), F.col("text_id").alias("in_text"), F.explode("words").alias("term"))
        .join(disclosed, "term")
        .groupBy("in_doc", "in_text")
        .agg(F.collect_set("term").alias("sought"))
    )
    sought = scratch.write(sought, "sought")
    places = find_spans(_blanked(F.col("text")), TERM, 4, lambda word, group: F.array_contains("sought", F.lower(word)))
    revealing = (
        docs.join(sought, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.xxhash64("text") == F.col("in_text")))
        .select("in_doc", "in_text", places.alias("terms"))
        .dropDuplicates(["in_doc", "in_text"])
    )
    return found.join(revealing, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_id") == F.col("in_text")), "left").select(
        "doc_id", "text_id", "entities", F.coalesce("terms", F.array().cast(SPAN)).alias("terms")
    )


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a hash of the places, and all places with revealing terms."""
    return find_personal_data(read_documents(spark, root)).select(
        "doc_id",
        *(count_kind(F.col("entities"), k).alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(span_list(F.col("entities"), KINDS), 256).alias("base_sha256"),
        span_list(F.concat("entities", "terms"), KINDS).alias("spans"),
    )


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with entities replaced by their kind, as in ``[EMAIL]``, and revealing terms by ``[TERM]``.

    A column ``n_chars`` is updated. Texts without findings stay as they are, null ones too.
    """
    scratch = Scratch(docs.sparkSession)
    found = find_personal_data(docs, scratch).where(F.size("terms") > 0)
    terms = found.groupBy("doc_id", "text_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.transform("terms", lambda s: F.lower(s["value"]))))).alias("terms")
    )
    doc, text, sought = (free_name(docs, name) for name in ("of_doc", "of_text", "terms"))
    terms = _broadcast_if_small(scratch.write(terms.toDF(doc, text, sought), "masked"))
    clean = docs.join(terms, docs.doc_id.eqNullSafe(F.col(doc)) & (F.xxhash64(docs.text) == F.col(text)), "left")
    for kind, (pattern, keep) in enumerate(RULES):
        clean = clean.withColumn("text", replace_matches(F.col("text"), pattern, keep, f"[{KINDS[kind].upper()}]"))
    # The marks of entities match first, so no term is found in them.
    marks = "|".join(kind.upper() for kind in KINDS[:4])
    masked = replace_matches(F.col("text"), rf"\[(?:{marks})\]|{TERM}", lambda w: F.array_contains(sought, F.lower(w)), "[TERM]")
    clean = clean.withColumn("text", F.when(F.col(sought).isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return clean.select(docs.columns)
