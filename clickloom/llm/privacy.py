"""Redact PII, and the terms that could re-identify it, using only Spark SQL.

Email addresses, IP addresses, card and phone numbers are the protected *entities*. Masking an entity
is not enough if the surrounding text contains a term, such as a name, that occurs almost exclusively
with it in the corpus. Following Sánchez and Batet (2016), an entity e has information content -log p(e)
and its pointwise mutual information (PMI) with a term t is log(p(e, t) / (p(e) p(t))), where p is the
fraction of documents. The term's *disclosure* is the PMI divided by the information content: 0 if the
term is independent of the entity, 1 if it never occurs without it.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import expressions
from clickloom.llm.expressions import let, prefix_scan
from clickloom.llm.scratch import stored

# Possessive quantifiers and lookbehinds keep time and stack usage linear on long runs without changing the matches.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NAME, _NUMBER = r"^\p{Lu}", r"\p{N}"
# Scripts that do not capitalise names. Unicode classifies Georgian letters as lower case.
_CASELESS_PATTERN = r"[\p{Lo}\p{IsGeorgian}]"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string>>"


def sanitise(
    docs: DataFrame,
    generalise_at: float = 0.9,
    remove_at: float = 0.99,
    min_support: int = 2,
) -> DataFrame:
    """Redact PII from ``text`` and add a ``spans`` column, overwriting any existing column of that name.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points of the original text.
    Entities matching ``PII_PATTERNS`` are replaced with a placeholder such as ``[EMAIL]``. In a document
    that mentions an entity, a term is ``generalised`` to ``[NAME]``, ``[NUMBER]`` or ``[WORD]`` if its
    disclosure of that entity is at least ``generalise_at``, and ``removed`` if it is at least ``remove_at``.
    Co-occurrence in fewer than ``min_support`` distinct texts may be coincidental, so such a term is never
    removed, and is generalised only if it is capitalised, contains a digit, uses a caseless script or is
    a substring of one of the text's entities. Spans are ordered by kind (``PII_PATTERNS`` order, then
    ``generalised``, then ``removed``), then by start. Overlapping spans share the replacement of the one
    that starts first.

    Returns one row per input row, regardless of id. Duplicate texts count towards document frequency
    but not support. Texts without entities, including null and empty texts, are returned unchanged.
    Texts are never truncated, thresholds are inclusive, and empty input produces empty output.
    """
    df = docs.select(
        expressions.pack_row(docs).alias("row"),
        F.col("text").cast("string").alias("text"),
    )
    df = _with_generator_column(df, "entities", find_entities(F.col("text")))
    pii_docs = stored(
        df.filter(F.size("entities") > 0).withColumn("digest", F.unhex(F.md5("text"))),
        "holders",
    )
    disclosing_terms = _find_disclosing_terms(
        expressions.texts(docs), pii_docs, generalise_at, min_support
    )
    kind = (
        F.when(F.col("proven") >= remove_at, "removed")
        .otherwise("generalised")
        .alias("kind")
    )
    terms = disclosing_terms.groupBy("digest").agg(
        F.collect_list(F.struct(kind, "start", "end", "value")).alias("terms")
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    annotated = pii_docs.join(stored(terms, "terms"), "digest", "left")
    annotated = _with_generator_column(
        annotated,
        "spans",
        F.concat("entities", F.coalesce(F.sort_array("terms"), empty_spans)),
    )
    redacted = annotated.select(
        "row",
        _replace_spans(F.col("text"), F.col("spans"), _placeholder).alias("text"),
        "spans",
    )
    unchanged = df.filter(F.size("entities") == 0).select(
        "row", "text", empty_spans.alias("spans")
    )
    spans = F.transform("spans", lambda span: span.dropFields("value"))
    return expressions.unpack_row(
        redacted.unionByName(unchanged), text=F.col("text"), spans=spans
    )


def find_entities(text: Column) -> Column:
    """Return the leftmost matches of each PII pattern that pass validation, as spans with their ``value``."""

    def extract_digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    validators = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        "card": lambda value: F.length(extract_digits(value)).between(16, 19)
        & _passes_luhn(extract_digits(value)),
        "phone": lambda value: F.length(extract_digits(value)).between(8, 15),
    }
    # Most texts lack a character the pattern requires, and checking for it is much cheaper than a full search.
    prefilters = {"email": text.contains("@"), "phone": text.contains("+")}

    def find_by_kind(kind: str, has_digit: Column) -> Column:
        matches = F.filter(
            _find_match_spans(text, PII_PATTERNS[kind], kind),
            lambda span: validators[kind](span["value"]),
        )
        return F.when(prefilters.get(kind, has_digit), matches).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(
            *(find_by_kind(kind, has_digit) for kind in PII_PATTERNS)
        ),
    )


def _find_disclosing_terms(
    corpus: DataFrame, pii_docs: DataFrame, threshold: float, min_support: int
) -> DataFrame:
    """Return disclosing term spans per text ``digest``, with their maximum disclosure that meets ``min_support``."""
    texts = pii_docs.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
        F.first("entities").alias("entities"),
    )
    texts = stored(texts, "texts")
    mentions = stored(_find_entity_mentions(texts), "mentions")
    has_min_support = F.col("support") >= min_support
    is_identifying = F.col("identifying")

    def flag_identifying(term: Column) -> Column:
        has_identifying_form = term["value"].rlike(
            f"{_NAME}|{_NUMBER}|{_CASELESS_PATTERN}"
        )
        return term.withField(
            "identifying",
            has_identifying_form | F.col("hidden").contains(F.lower(term["value"])),
        )

    max_support = stored(
        mentions.groupBy("digest").agg(F.max("support").alias("support")), "support"
    )
    masked_text = _replace_spans(
        F.col("text"),
        F.col("entities"),
        lambda span, width: F.repeat(F.lit(" "), width),
    )
    entity_text = F.lower(F.array_join("entities.value", " "))
    term_spans = (
        _with_generator_column(
            _with_generator_column(
                texts.join(max_support, "digest"), "blanked", masked_text
            ),
            "hidden",
            entity_text,
        )
        .select(
            "digest",
            "support",
            F.inline(
                F.transform(
                    _find_match_spans(F.col("blanked"), TERM_PATTERN, "term"),
                    flag_identifying,
                )
            ),
        )
        .filter(has_min_support | is_identifying)
        .select(
            "digest",
            "start",
            "end",
            "value",
            "identifying",
            F.lower("value").alias("term"),
        )
    )
    term_spans = stored(term_spans, "places")

    n_docs = F.lit(corpus.count())
    doc_terms = F.array_distinct(
        F.transform(
            F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0),
            lambda term: F.lower(term),
        )
    )
    doc_frequencies = (
        corpus.select(F.explode(doc_terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )

    def compute_disclosure(n_joint: Column) -> Column:
        return 1 - F.try_divide(
            F.log(F.greatest("n_term", n_joint) / n_joint),
            F.log(n_docs / F.col("n_entity")),
        )

    # Prune pairs that would stay below the threshold even if the term occurred in all of the entity's documents.
    pairs = (
        term_spans.select("digest", "term")
        .distinct()
        .join(stored(doc_frequencies, "frequencies"), "term")
    )
    pairs = stored(
        pairs.join(mentions, "digest").filter(
            compute_disclosure(F.col("n_entity")) >= threshold
        ),
        "pairs",
    )
    risks = (
        pairs.groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("support"))
        .select(
            "entity",
            "term",
            "support",
            compute_disclosure(F.col("together")).alias("disclosure"),
        )
        .filter(F.col("disclosure") >= threshold)
    )
    risky_terms = (
        pairs.drop("support")
        .join(stored(risks, "risks"), ["entity", "term"])
        .groupBy("digest", "term")
    )
    risky_terms = stored(
        risky_terms.agg(
            F.max(F.when(has_min_support, F.col("disclosure"))).alias("proven")
        ),
        "risky",
    )
    return term_spans.join(risky_terms, ["digest", "term"]).filter(
        F.col("proven").isNotNull() | is_identifying
    )


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per ``digest`` and ``entity``, with ``copies`` and the entity's document count and ``support``.

    Entities that occur in exactly the same texts have the same disclosing terms and are merged, so the
    terms of a mailing list are joined to one entity instead of every address.
    """

    def normalise(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        return F.when(span["kind"].isin("card", "phone"), digits).otherwise(
            F.lower(span["value"])
        )

    mentions = texts.select(
        "digest",
        "copies",
        F.explode(F.array_distinct(F.transform("entities", normalise))).alias("name"),
    )
    signature = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "digest")).alias(f"half{half}")
            for half in (0, 1)
        )
    )
    entities = mentions.groupBy("name").agg(
        signature.alias("entity"),
        F.sum("copies").alias("n_entity"),
        F.count("*").alias("support"),
    )
    return mentions.join(stored(entities, "entities"), "name").drop("name").distinct()


def _with_generator_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that downstream filters and lambdas do not re-evaluate its expression."""
    return df.withColumn(name, F.explode(F.array(value)))


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        F.aggregate(
            doubled,
            F.lit(0),
            lambda total, n: total + F.when(n > 9, n - 9).otherwise(n),
        )
        % 10
        == 0
    )


def _find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return regex matches as spans, computing end offsets from a prefix sum of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(matches, lambda value, i: F.length(value) + F.length(gaps[i])),
            lambda a, b: a + b,
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    matches_and_gaps = F.array(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)
    )
    return let(matches_and_gaps, lambda pair: build_spans(pair[0], pair[1]))


def _placeholder(span: Column, width: Column) -> Column:
    category = F.when(span["value"].rlike(_NUMBER), "NUMBER").when(
        span["value"].rlike(_NAME), "NAME"
    )
    label = F.when(span["kind"] == "generalised", category.otherwise("WORD")).otherwise(
        F.upper(span["kind"])
    )
    has_overlap = width < span["end"] - span["start"]
    return F.when((span["kind"] == "removed") | has_overlap, "").otherwise(
        F.concat(F.lit("["), label, F.lit("]"))
    )


def _replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace one or more spans; ``replacement`` receives each span and its width not covered by earlier spans."""

    def rewrite(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so code points can be indexed without scanning from the start of the text.
            chunk = utf32.substr(4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_segment(item: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            width = max_ends[i] - F.greatest(prev_end, item["start"])
            return F.concat(
                slice_text(prev_end, item["start"]), replacement(item["span"], width)
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), tail
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(sorted_spans, lambda item: item["span"]["end"]), F.greatest
        )
        return let(
            max_ends,
            lambda ends: let(
                F.encode(text, "UTF-32"),
                lambda utf32: rewrite(utf32, sorted_spans, ends),
            ),
        )

    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest"),
            span.alias("span"),
        ),
    )
    return let(F.sort_array(keyed_spans), replace_sorted)
