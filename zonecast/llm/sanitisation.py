"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only DataFrame functions.

Masking an entity such as an address is not enough if it can be inferred from the surrounding
terms. The disclosure risk of a term t for a protected entity e is estimated from the corpus:

    disclosure = PMI(e; t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

The score is 0 for a term that is independent of the entity and 1 for a term that identifies it.
Probabilities are relative document frequencies, and p(e | t) is the fraction of documents with t
that also contain e, at any distance. Text inside an entity mention is not counted as a term.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import holds
from zonecast.llm.personal_data import (
    ENTITY_TYPES,
    find_entity_mentions,
    find_match_spans,
    replace_spans,
)
from zonecast.llm.support.expressions import (
    digest,
    let,
    find_matches,
    coalesce_empty,
    temp_column_name,
    with_struct_fields,
)
from zonecast.llm.support.tables import Workspace, broadcast_if_small, look_up
from zonecast.operators.joins import MATCHED, skew_join
from zonecast.session import get_shuffle_partitions

TERM = r"[\p{L}\p{M}\p{N}]+"
# Matches a possible name or number: a term that contains a digit or does not start in lower case.
NAME_OR_NUMBER = r"^\P{Ll}|\p{N}"
# In texts with at most this many entities, every entity is paired directly with every term.
FEW_ENTITIES = 16


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure thresholds for generalising or removing a term.

    A term scoring at least `generalise_from` is replaced by its class, and one scoring at least
    `remove_from` is removed. A single co-occurrence may be chance, so if a term and an entity
    co-occur in fewer than `least_support` distinct texts, the shortfall is counted as documents
    containing the term without the entity, and the term must look like a name or a number. A name
    that occurs once then has p(e | t) = 1/2, and is generalised in a corpus of 102 or more documents.
    """

    generalise_from: float = 0.85
    remove_from: float = 0.97
    least_support: int = 2

    def __post_init__(self):
        if self.least_support < 1:
            raise SettingsError("least_support must be positive")
        if not self.generalise_from <= self.remove_from:
            raise SettingsError(
                "generalise_from must be a number no greater than remove_from"
            )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add the redacted `spans` (`kind`, `start`, `end`) and the `sanitised` text.

    Each entity is replaced by its kind, such as [EMAIL]. In documents that mention an entity, every
    occurrence of a term that discloses it also gets a span: of kind `hint` if it is generalised to
    [NAME], [NUMBER] or [TERM], and `identifier` if it is removed. Spans are sorted by start,
    then kind. Documents without entities are unchanged, and null texts stay null.
    """
    workspace = Workspace(docs.sparkSession)
    texts = workspace.store(_find_texts_with_entities(docs))
    entities = workspace.store(_extract_entities(texts))
    terms = workspace.store(_terms(texts))
    frequencies = workspace.store(_compute_document_frequencies(terms, texts, docs))
    doc_count = docs.count()
    cooccurrences = _build_cooccurrences(
        entities, terms, frequencies, doc_count, policy, workspace
    )
    risky_terms = workspace.store(_risky_terms(cooccurrences, doc_count, policy))
    workspace.release(entities, terms, frequencies, cooccurrences)

    spans = _build_entity_spans(texts).unionByName(
        _build_term_spans(texts, risky_terms, policy)
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "kind", "replacement"))
    )
    redactions = workspace.store(
        spans.groupBy("digest").agg(sorted_spans.alias("spans"))
    )
    workspace.release(texts, risky_terms)

    temp_col = temp_column_name()
    redactions = broadcast_if_small(redactions, 48 + 96 * F.size("spans"))
    doc_spans = F.coalesce(F.col(temp_col)["spans"], F.array())
    output_cols = {
        "spans": F.transform(
            doc_spans,
            lambda span: F.struct(
                *(span[f].alias(f) for f in ("kind", "start", "end"))
            ),
        ),
        "sanitised": replace_spans(
            F.col("text"), doc_spans, lambda span, _: span["replacement"]
        ),
    }
    return (
        look_up(docs, redactions, {"digest": digest("text")}, temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _find_texts_with_entities(docs: DataFrame) -> DataFrame:
    mentions_struct = F.struct(find_entity_mentions(F.col("text")).alias("mentions"))
    return (
        with_struct_fields(docs.select("text"), mentions_struct)
        .filter(F.size("mentions") > 0)
        .groupBy(digest("text").alias("digest"))
        .agg(
            F.first("text").alias("text"),
            F.first("mentions").alias("mentions"),
            F.count("*").alias("copies"),
        )
    )


def _extract_entities(texts: DataFrame) -> DataFrame:
    """Return the entities in each text with their document frequencies.

    Entities that occur in exactly the same texts have equal scores, so only one representative is
    kept. This avoids pairing every name with every address in a long list of names and addresses.
    """
    entity = F.explode(F.array_distinct("mentions.entity")).alias("entity")
    text_entities = texts.select("digest", "copies", entity)
    fingerprint = _text_set_fingerprint(F.lit(True))
    representatives = (
        text_entities.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), fingerprint.alias("places"))
        .groupBy("with_entity", "places")
        .agg(F.min("entity").alias("entity"))
    )
    return skew_join(
        text_entities.drop("copies"), representatives.drop("places"), "entity"
    )


def _text_set_fingerprint(counted: Column) -> Column:
    """Aggregate the texts where `counted` is true into an order-independent 128-bit fingerprint."""
    hashes = (F.when(counted, F.xxhash64(F.lit(seed), "digest")) for seed in range(2))
    return F.struct(
        *(F.bit_xor(value).alias(f"h{n}") for n, value in enumerate(hashes))
    )


def _mask_entities() -> Column:
    """Replace entity mentions with spaces, preserving character offsets."""
    return replace_spans(
        F.col("text"),
        F.col("mentions"),
        lambda _, length: F.repeat(F.lit(" "), length.cast("int")),
    )


def _explode_terms(text: Column) -> Column:
    return F.explode(F.array_distinct(find_matches(text, TERM))).alias("term")


def _terms(texts: DataFrame) -> DataFrame:
    """Return the distinct terms in each text, excluding entity mentions."""
    return texts.select("digest", "copies", _explode_terms(_mask_entities()))


def _compute_document_frequencies(
    terms: DataFrame, texts: DataFrame, docs: DataFrame
) -> DataFrame:
    """Count the documents that contain each term outside an entity mention.

    Counts are taken on the raw documents, then corrected for `texts`, so entity detection runs only once.
    """
    term_counts = (
        docs.select(F.lit(1).alias("copies"), _explode_terms(coalesce_empty("text")))
        .union(texts.select(-F.col("copies"), _explode_terms(F.col("text"))))
        .union(terms.select("copies", "term"))
    )
    return term_counts.groupBy("term").agg(F.sum("copies").alias("with_term"))


def _disclosure_score(joint_count: Column, term_count: Column, total: int) -> Column:
    """Compute PMI / IC, or null if the entity is in all `total` documents and so has zero IC."""
    information_content = F.log(total / F.col("with_entity"))
    return F.try_divide(
        F.log(F.try_divide(joint_count, term_count)) + information_content,
        information_content,
    )


def _build_cooccurrences(
    entities: DataFrame,
    terms: DataFrame,
    frequencies: DataFrame,
    total: int,
    policy: RedactionPolicy,
    workspace: Workspace,
) -> DataFrame:
    """Materialise the entity-term pairs in each text that can affect its redaction.

    A pair is pruned if the term is too common to disclose the entity even if it occurred in all the
    entity's texts. An exempt (`spared`) entity is only checked against terms it was paired with elsewhere.
    """
    max_disclosure = _disclosure_score(F.col("with_entity"), F.col("with_term"), total)
    mentions = workspace.store(_flag_pairing_exemptions(entities, terms))
    non_exempt, exempt = (
        mentions.filter(condition).drop("spared")
        for condition in ("NOT spared", "spared")
    )
    terms = skew_join(terms, frequencies, "term")
    pairs = workspace.store(
        _pair_entities_with_terms(non_exempt, terms).filter(
            max_disclosure >= policy.generalise_from
        )
    )
    if exempt.isEmpty():
        workspace.release(mentions)
        return pairs
    candidates = skew_join(pairs.select("entity", "term"), exempt, "entity").distinct()
    all_pairs = workspace.store(
        pairs.unionByName(skew_join(candidates, terms, ["digest", "term"]))
    )
    workspace.release(mentions, pairs)
    return all_pairs


def _flag_pairing_exemptions(entities: DataFrame, terms: DataFrame) -> DataFrame:
    """Flag each text's entities as `spared` if they are exempt from pairing with all its terms.

    A listing is a text with many entities, such as a directory. Entities in the same listings have
    equal co-occurrence counts there, so the rarest scores highest. The others matter only for terms
    they also co-occur with elsewhere, and are exempt if looking those up is cheaper than full pairing.
    """
    counts = [df.groupBy("digest").count() for df in (entities, terms)]
    counts = counts[0].join(counts[1], "digest").toDF("digest", "n_entities", "n_terms")
    text_entities = skew_join(entities, counts, "digest")
    is_listing = F.col("n_entities") > FEW_ENTITIES
    non_listing_term_count = F.sum(F.when(is_listing, 0.0).otherwise(F.col("n_terms")))
    entity_stats = text_entities.groupBy("entity", "with_entity").agg(
        _text_set_fingerprint(is_listing).alias("listings"),
        F.sum(F.when(is_listing, F.col("n_terms"))).alias("pairs"),
        (non_listing_term_count * F.count_if(is_listing)).alias("seeks"),
    )
    entity_stats = entity_stats.filter(F.col("pairs").isNotNull())
    rarest = F.min(F.struct("with_entity", "entity"))["entity"].alias("rarest")
    entity_stats = skew_join(
        entity_stats, entity_stats.groupBy("listings").agg(rarest), "listings"
    )
    exempt = entity_stats.filter("entity != rarest AND seeks < pairs").select("entity")
    flagged = skew_join(text_entities, exempt, "entity", "marked")
    return flagged.select(
        *entities.columns, holds(is_listing & F.col(MATCHED)).alias("spared")
    )


def _pair_entities_with_terms(entities: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each entity to every term in its text, salting texts with many entities to reduce skew."""
    salt_counts = entities.groupBy("digest").agg(
        F.ceil(F.count("*") / FEW_ENTITIES).alias("slices")
    )
    salt_counts = salt_counts.filter(F.col("slices") > 1)
    if salt_counts.isEmpty():
        return skew_join(terms, entities, "digest")
    num_salts = F.coalesce("slices", F.lit(1))
    num_partitions = get_shuffle_partitions(terms.sparkSession)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = skew_join(df, salt_counts, "digest", "left").withColumn("slice", salt)
        return df.drop("slices").repartition(num_partitions, "digest", "slice")

    entity_salt = F.pmod(F.xxhash64("entity"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(terms, all_salts)
        .join(add_salt(entities, entity_salt), ["digest", "slice"])
        .drop("slice")
    )


def _risky_terms(meetings: DataFrame, total: int, policy: RedactionPolicy) -> DataFrame:
    """Return the terms to redact in each text, with their maximum disclosure score over its entities."""
    shortfall = F.greatest(policy.least_support - F.count("*"), F.lit(0))
    disclosure = _disclosure_score(
        F.sum("copies"), F.col("with_term") + shortfall, total
    )
    is_eligible = (shortfall == 0) | F.col("term").rlike(NAME_OR_NUMBER)
    scores = (
        meetings.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.when(is_eligible, disclosure).alias("disclosure"))
        .filter(F.col("disclosure") >= policy.generalise_from)
        .select("entity", "term", "disclosure")
    )
    scored = skew_join(meetings, scores, ["entity", "term"])
    return scored.groupBy("digest", "term").agg(F.max("disclosure").alias("disclosure"))


def _build_entity_spans(texts: DataFrame) -> DataFrame:
    spans = texts.select("digest", F.inline("mentions")).drop("entity")
    return spans.withColumn("replacement", F.format_string("[%s]", F.upper("kind")))


def _build_term_spans(
    texts: DataFrame, risky_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    matches = let(_mask_entities(), lambda text: find_match_spans(text, TERM))
    term_spans = texts.join(risky_terms, "digest", "left_semi").select(
        "digest", F.inline(matches)
    )
    risky_spans = skew_join(
        term_spans.withColumnRenamed("value", "term"), risky_terms, ["digest", "term"]
    )
    should_remove = F.col("disclosure") >= policy.remove_from
    term = F.col("term")
    return risky_spans.select(
        "digest",
        "start",
        F.lit(len(ENTITY_TYPES)).alias("rank"),
        "end",
        F.when(should_remove, "identifier").otherwise("hint").alias("kind"),
        F.when(should_remove, "")
        .when(term.rlike(r"\p{N}"), "[NUMBER]")
        .when(term.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[TERM]")
        .alias("replacement"),
    )
