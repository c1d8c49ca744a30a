"""Find credentials in documents, weak ones by the parts that they occur with.

Assigned passwords and tokens, access keys and long hexadecimal strings are reported wherever they stand. A user
name, a random-looking string or a service address alone is nothing to report. Together they are a usable
credential: access identifiers, secrets and endpoints of one document are joined where less than ``SCOPE``
characters lie between them, and a weak part is reported only if complementary parts are there. An identifier
needs a secret, a secret needs an identifier or an endpoint, and an endpoint needs both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.spans import SPAN, count_kind, find_spans, span_list
from ratelake.llm.storage import Scratch, read_documents

KINDS = ("assign", "access", "hex", "identifier", "value", "endpoint")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
IDENTIFIER = r"""(?i:user|username|login|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)"""
VALUE = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{24,}+"
ENDPOINT = r"(?i:https?|jdbc:[a-z]+|s3|ftp|ssh)://[^\x00-\x20\x22'<>]+"
#: Part that each kind plays in a credential.
IDENTIFIES, PROVES, LEADS_TO = 1, 2, 4
ROLES = (PROVES, IDENTIFIES, PROVES, IDENTIFIES, PROVES, LEADS_TO)
#: Characters between parts that belong together.
SCOPE = 200


def _any(match: Column, group: Column) -> Column:
    return F.lit(True)


def _looks_random(match: Column, group: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")


def find_secrets(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``doc_id``, ``strong`` and ``linked`` of each row: spans with ``start``, ``end``, ``kind`` (in ``KINDS``), ``value``.

    A null text counts as empty. Rows with equal ``doc_id`` and text get the same spans.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_id"),
        F.concat(
            find_spans(text, ASSIGN, 0, lambda match, value: F.length(value) >= 8, group=2),
            find_spans(text, ACCESS, 1, _any),
            find_spans(text, HEX, 2, _any),
        ).alias("strong"),
        F.concat(
            find_spans(text, IDENTIFIER, 3, _any),
            find_spans(text, VALUE, 4, _looks_random),
            find_spans(text, ENDPOINT, 5, _any),
        ).alias("weak"),
    )
    found = scratch.write(found, "found")
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), "text_id"]
    role = F.element_at(F.array(*map(F.lit, ROLES)), F.col("part.kind") + 1)
    parts = found.where(F.size("weak") > 0).select(*key, F.explode(F.concat("strong", "weak")).alias("part")).distinct()
    parts = parts.withColumns({"role": role, "first": F.floor(F.col("part.start") / SCOPE)})
    # A part lies in all stretches of text from its start to its end, and meets what lies in those that it can reach.
    reach = F.sequence(F.col("first") - 1, F.floor((F.col("part.end") + SCOPE) / SCOPE))
    weak = parts.where("part.kind >= 3").select(
        "doc", "text_id", F.col("part").alias("own"), F.col("role").alias("own_role"), (F.col("first") - 1).alias("own_first"), F.explode(reach).alias("cell")
    )
    parts = parts.withColumn("cell", F.explode(F.sequence("first", F.floor(F.col("part.end") / SCOPE))))
    # Two parts may share many stretches; the first of those counts.
    once = F.col("cell") == F.greatest("first", "own_first")
    near = (F.col("part.start") - F.col("own.end") < SCOPE) & (F.col("own.start") - F.col("part.end") < SCOPE)
    with_roles = (
        weak.join(parts, ["doc", "text_id", "cell"])
        .where(once & near)
        .groupBy("doc", "text_id", "own", "own_role")
        .agg(F.bit_or("role").alias("near"))
    )
    identified, proven, led = (F.col("near").bitwiseAND(role) > 0 for role in (IDENTIFIES, PROVES, LEADS_TO))
    complete = (
        F.when(F.col("own_role") == IDENTIFIES, proven)
        .when(F.col("own_role") == PROVES, identified | led)
        .otherwise(identified & proven)
    )
    linked = with_roles.where(complete).groupBy("doc", "text_id").agg(F.collect_list("own").alias("linked"))
    return found.withColumn("doc", key[0]).join(linked, ["doc", "text_id"], "left").select(
        "doc_id", "strong", F.coalesce("linked", F.array().cast(SPAN)).alias("linked")
    )


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, a hash of their places, and all places."""
    return find_secrets(read_documents(spark, root)).select(
        "doc_id",
        *(count_kind(F.col("strong"), k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(span_list(F.col("strong"), KINDS), 256).alias("base_sha256"),
        span_list(F.concat("strong", "linked"), KINDS).alias("spans"),
    )
