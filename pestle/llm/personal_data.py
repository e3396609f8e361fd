"""Detect and redact personal data (PII) and nearby terms that could re-identify it.

Regular expressions detect the protected entities: e-mail addresses, IP addresses, card numbers and phone
numbers. Masking an entity is not enough if a rare name or code nearby also identifies it. Following
C-sanitisation (Sánchez and Batet, JASIST 2016), the corpus models the attacker's knowledge, and the
fraction of an entity c's information content disclosed by a term t is:

    PMI(c; t) / IC(c) = 1 + log P(c | t) / -log P(c)

P(c) is the fraction of documents containing c. P(c | t) is the fraction of documents containing t in which
t occurs near c. Counting only nearby terms keeps the number of pairs linear in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.llm.arrays import (
    find_all,
    let,
    find_all_spans,
    replace_spans,
    total,
    with_text_slicer,
)
from pestle.llm.rows import (
    ROW_COLUMN,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from pestle.operators.joins import summarise
from pestle.storage import Scratch, materialize

# Regexes for the protected entities. Possessive quantifiers and look-behinds do not change the matches;
# they keep matching linear and avoid stack overflows on very long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REVEALING_TERM_KIND = "term"
SPAN_KINDS = (*PII_PATTERNS, REVEALING_TERM_KIND)
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

Generalisation = Callable[[Column], Column]


def word_class(term: Column) -> Column:
    """Map a lower-case term to [NUMBER], [CODE] or [WORD]. This is the default generalisation."""
    return (
        F.when(~term.rlike("[0-9]"), "[WORD]")
        .when(term.rlike("[^0-9]"), "[CODE]")
        .otherwise("[NUMBER]")
    )


def sanitise(
    docs: DataFrame,
    *,
    max_disclosure: float = 0.9,
    min_support: int = 1,
    context_chars: int = 64,
    generalise: Generalisation = word_class,
) -> DataFrame:
    """Add ``spans`` (start, end, kind, replacement; code point offsets, sorted by start) and ``sanitised_text``.

    Entities are replaced with [EMAIL], [IP], [CARD] or [PHONE]. A term within ``context_chars`` of an entity
    is revealing if its disclosure score exceeds ``max_disclosure`` and the two co-occur in at least
    ``min_support`` documents. All its occurrences in that document are replaced with ``generalise(term)``,
    or removed if the generalisation is null or also revealing. Documents without entities are unchanged.

    Each input row produces one output row and counts as one document, even with a null or duplicate id.
    Null or empty text produces no spans and an empty sanitised text. Spans with the same start are ordered
    as in ``SPAN_KINDS``. Only documents that contain an entity are shuffled.
    """
    rows = pack_rows(
        docs,
        key=document_key(),
        text=text_or_empty(),
        entities=find_entities(text_or_empty()),
    )
    pii_rows = materialize(
        _filter_rows_with_entities(rows), "entity-holders"
    ).withColumn("text", F.col(ROW_COLUMN)["text"])
    with Scratch(docs.sparkSession) as scratch:
        contexts = scratch.store(
            _extract_entity_contexts(pii_rows, context_chars), "entity-contexts"
        )
        scores = _compute_disclosure_scores(rows, pii_rows, contexts, generalise)
        is_revealing = (F.col("disclosure") > max_disclosure) & (
            F.col("together") >= min_support
        )
        revealing_terms = scratch.store(
            scores.filter(is_revealing).select("entity", "form"), "revealing-terms"
        )
        replacements = materialize(
            _build_replacement_maps(contexts, revealing_terms, generalise),
            "replacements",
        )

    spans = F.sort_array(
        F.concat(_entity_spans(F.col("entities")), _term_spans(F.col("replacements")))
    )
    annotated_rows = pii_rows.join(replacements, "key", "left").select(
        ROW_COLUMN,
        "text",
        F.transform(spans, lambda span: span.dropFields("order")).alias("spans"),
    )
    empty_spans = F.array().cast(annotated_rows.schema["spans"].dataType)
    clean_rows = rows.filter(F.size("entities") == 0).select(
        ROW_COLUMN, "text", empty_spans.alias("spans")
    )
    redacted_rows = annotated_rows.withColumn(
        "text",
        replace_spans(
            F.col("text"), F.col("spans"), lambda span, _: span["replacement"]
        ),
    )
    return unpack_rows(
        clean_rows.unionByName(redacted_rows),
        {"spans": "spans", "sanitised_text": "text"},
    )


def find_entities(text: Column) -> Column:
    """Return the spans of valid PII matches sorted by start, each with its ``kind`` and a normalised ``entity``."""

    def find_by_kind(kind: str) -> Column:
        search_text = F.when(
            text.contains("@") if kind == "email" else text.rlike("[0-9]"), text
        ).otherwise("")
        valid_matches = F.filter(
            find_all_spans(search_text, PII_PATTERNS[kind]),
            lambda match: _is_valid_entity(kind, match["value"]),
        )
        return F.transform(
            valid_matches,
            lambda match: _build_sortable_span(
                match, kind, entity=_normalise_entity(kind, match["value"])
            ),
        )

    entities = F.sort_array(F.concat(*map(find_by_kind, PII_PATTERNS)))
    return F.when(text.rlike("[0-9@]"), entities).otherwise(F.array())


def _is_valid_entity(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
        )
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: F.length(digits).between(14, 19) & _passes_luhn(digits),
        )
    if kind == "phone":
        return F.length(_extract_digits(value)).between(10, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    doubled = F.transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    return (
        total(
            F.transform(
                doubled, lambda value: F.when(value > 9, value - 9).otherwise(value)
            )
        )
        % 10
        == 0
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _normalise_entity(kind: str, value: Column) -> Column:
    """Return a canonical key for an entity, independent of case and formatting."""
    return F.concat(
        F.lit(f"{kind}:"),
        _extract_digits(value) if kind in ("card", "phone") else F.lower(value),
    )


def _build_sortable_span(match: Column, kind: str, **fields: Column) -> Column:
    """Build a span struct that sorts by start, then by kind."""
    base_fields = {
        "start": match["start"],
        "order": F.lit(SPAN_KINDS.index(kind)),
        "end": match["end"],
        "kind": F.lit(kind),
    }
    return F.struct(
        *(field.alias(name) for name, field in (base_fields | fields).items())
    )


def _filter_rows_with_entities(rows: DataFrame) -> DataFrame:
    """Keep rows that contain an entity. Using ``explode`` scans each text once; a filter would scan it twice."""
    non_empty = F.filter(F.array("entities"), lambda entities: F.size(entities) > 0)
    return rows.select(ROW_COLUMN, "key", F.explode(non_empty).alias("entities"))


def _mask_entities() -> Column:
    """Replace entities with spaces so that their parts are not extracted as terms."""
    return replace_spans(
        F.col("text"), F.col("entities"), lambda _, width: F.repeat(F.lit(" "), width)
    )


def _extract_terms(text: Column) -> Column:
    return F.transform(
        F.array_distinct(find_all(text, TERM_PATTERN)), lambda term: F.lower(term)
    )


def _expand_terms(terms: Column, generalise: Generalisation) -> Column:
    """Return the distinct terms and their generalisations, which are scored the same way."""
    return let(
        terms,
        lambda originals: F.array_compact(
            F.array_union(
                originals, F.transform(originals, lambda term: generalise(term))
            )
        ),
    )


def _extract_entity_contexts(pii_rows: DataFrame, context_chars: int) -> DataFrame:
    """Return one row per entity mention, with the ``terms`` that lie entirely within its context window."""

    def extract_mentions(slice_text: Callable[[Column, Column], Column]) -> Column:
        # The text is padded with a space, and the slice includes one extra character on each side.
        # Any term touching either end of the slice therefore extends beyond the context window.
        def extract_context(mention: Column) -> Column:
            context = slice_text(
                mention["start"] - context_chars, mention["end"] + context_chars + 2
            )
            terms = _extract_terms(
                F.regexp_replace(context, rf"\A{TERM_PATTERN}|{TERM_PATTERN}+\z", "")
            )
            return F.struct(mention["entity"].alias("entity"), terms.alias("terms"))

        return F.transform("entities", extract_context)

    padded = F.concat(F.lit(" "), _mask_entities(), F.lit(" "))
    numbered = pii_rows.withColumn("document", F.monotonically_increasing_id())
    return numbered.select(
        "document", "key", F.inline(with_text_slicer(padded, extract_mentions))
    )


def _compute_disclosure_scores(
    rows: DataFrame,
    pii_rows: DataFrame,
    contexts: DataFrame,
    generalise: Generalisation,
) -> DataFrame:
    """Compute the document co-occurrence count (``together``) and disclosure for each entity and nearby ``form``."""
    forms = rows.select(
        F.explode(_expand_terms(_extract_terms(F.col("text")), generalise)).alias(
            "form"
        )
    )
    entities = pii_rows.select(
        F.explode(F.array_distinct("entities.entity")).alias("entity")
    )
    cooccurrences = (
        contexts.select(
            "document",
            "entity",
            F.explode(_expand_terms(F.col("terms"), generalise)).alias("form"),
        )
        .groupBy("entity", "form")
        .agg(F.count_distinct("document").alias("together"))
    )
    information_content = F.log(F.lit(rows.count()) / F.col("with_entity"))
    # A term that directly adjoins an entity is only extracted after masking, so ``with_form`` may undercount it.
    conditional_probability = F.col("together") / F.greatest("with_form", "together")
    return (
        cooccurrences.join(
            summarise(forms, "form", F.count("*").alias("with_form")), "form", "left"
        )
        .join(
            summarise(entities, "entity", F.count("*").alias("with_entity")), "entity"
        )
        .withColumn(
            "disclosure",
            1 + F.try_divide(F.log(conditional_probability), information_content),
        )
    )


def _build_replacement_maps(
    contexts: DataFrame, revealing_terms: DataFrame, generalise: Generalisation
) -> DataFrame:
    """Build a map from revealing term to replacement for each document key."""
    suppressions = revealing_terms.select(
        "entity", F.col("form").alias("general"), F.lit("").alias("nothing")
    )
    term_replacements = (
        revealing_terms.select(
            "entity",
            F.col("form").alias("term"),
            generalise(F.col("form")).alias("general"),
        )
        .join(suppressions, ["entity", "general"], "left")
        .select(
            "entity",
            "term",
            F.coalesce("nothing", "general", F.lit("")).alias("replacement"),
        )
    )
    return (
        contexts.select("key", "entity", F.explode("terms").alias("term"))
        .join(term_replacements, ["entity", "term"])
        .groupBy("key", "term")
        .agg(F.min("replacement").alias("replacement"))
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "replacement"))).alias(
                "replacements"
            )
        )
    )


def _entity_spans(entities: Column) -> Column:
    def with_placeholder(span: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return span.dropFields("entity").withField("replacement", placeholder)

    return F.transform(entities, with_placeholder)


def _term_spans(replacements: Column) -> Column:
    def build_term_span(match: Column) -> Column:
        return _build_sortable_span(
            match,
            REVEALING_TERM_KIND,
            replacement=F.try_element_at(replacements, F.lower(match["value"])),
        )

    search_text = F.when(replacements.isNotNull(), _mask_entities()).otherwise("")
    terms = let(search_text, lambda text: find_all_spans(text, TERM_PATTERN))
    return F.filter(
        F.transform(terms, build_term_span),
        lambda span: span["replacement"].isNotNull(),
    )
