"""Detect licence statements with a positional inverted index of rare words, using only built-in Spark functions.

Each template word is weighted by its inverse document frequency (IDF) across the templates. The index maps the
highest-IDF mandatory words of each template to postings of (template, word position). A file's words are looked up in
the index, and each posting implies a start position for its template. Intersecting these start positions gives the
candidates where a template's rare words occur at the expected offsets. Key phrases are verified only for candidates.

The indexed words are mandatory, so the index introduces no false negatives.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    exists,
    flatten,
    floor,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from nightrate.errors import InputError, TooLargeError
from nightrate.llm.license_templates import TEMPLATES, Template
from nightrate.llm.rows import (
    collection_literal,
    bind_once,
    text_of,
    with_struct_fields,
)
from nightrate.llm.words import WORD_PATTERN, tokenize_words

MIN_SCORE = 0.5
INDEXED_WORDS = 3
# Capped because the templates are embedded in the query plan as literals.
MAX_TEMPLATE_WORDS = 200_000

_TERMS_SCHEMA = "array<array<struct<position: int, word: string, mandatory: boolean, weight: double>>>"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace `n_words`, `matches`, `labels` (distinct and sorted) and `score` (the best match score, or 0).

    Each match has a `start` (zero-based word index; negative if the file lacks the template's leading words), a
    `template` index, a `label` and a `score`: the fraction of the template's IDF weight matched at the expected
    positions. A match must contain all key phrases and reach `min_score`. Punctuation and ASCII case are ignored.
    Optional words may be substituted, but not inserted or deleted. Matches may overlap and are sorted by `start`.

    Null and empty texts have no words. Texts are never truncated, duplicate rows get identical results, and there is
    no shuffle.
    """
    terms = _build_weighted_terms(templates)
    all_terms = collection_literal(terms, _TERMS_SCHEMA)
    labels = collection_literal(
        [template.label for template in templates], "array<string>"
    )

    def verify(words: Column, candidate: Column) -> Column:
        template = pmod(candidate, lit(len(terms))).cast("int")
        start = floor(candidate / len(terms))
        missing_terms = F.filter(
            all_terms[template],
            lambda term: ~term["word"].eqNullSafe(get(words, start + term["position"])),
        )
        score = aggregate(
            missing_terms, lit(1.0), lambda acc, term: acc - term["weight"]
        )
        match = struct(
            start.alias("start"),
            template.alias("template"),
            labels[template].alias("label"),
            score.alias("score"),
        )
        return when(
            ~exists(missing_terms, lambda term: term["mandatory"])
            & (score >= min_score),
            match,
        )

    def scan(words: Column) -> Column:
        verified = transform(
            _find_candidate_positions(words, terms),
            lambda candidate: verify(words, candidate),
        )
        matches = sort_array(F.filter(verified, lambda match: match.isNotNull()))
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    scanned = with_struct_fields(files, bind_once(tokenize_words(text_of(text)), scan))
    summary = struct(
        sort_array(array_distinct("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )
    return with_struct_fields(scanned, summary)


def _build_weighted_terms(templates: Sequence[Template]) -> list[list[dict]]:
    """Return each template's terms with IDF weights that sum to 1, sorted by descending weight, then word length."""
    tokenized = [_tokenize_template(template) for template in templates]
    if not tokenized:
        raise InputError("there are no licence templates")
    if sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS:
        raise TooLargeError(
            f"there are more than {MAX_TEMPLATE_WORDS:,} words in the licence templates"
        )
    doc_frequency = Counter(word for tokens in tokenized for word in dict(tokens))
    idf = {
        word: math.log1p(len(tokenized) / count)
        for word, count in doc_frequency.items()
    }
    weighted_terms = []
    for tokens in tokenized:
        total_idf = sum(idf[word] for word, _ in tokens)
        terms = [
            {
                "position": position,
                "word": word,
                "mandatory": mandatory,
                "weight": idf[word] / total_idf,
            }
            for position, (word, mandatory) in enumerate(tokens)
        ]
        weighted_terms.append(
            sorted(terms, key=lambda term: (-term["weight"], -len(term["word"])))
        )
    return weighted_terms


def _tokenize_template(template: Template) -> list[tuple[str, bool]]:
    """Split a template into (word, mandatory) pairs. A word is mandatory if it is part of a key phrase."""
    parts = re.split(r"[\[\]]", template.wording.encode().lower().decode())
    tokens = [
        (word, i % 2 == 1)
        for i, part in enumerate(parts)
        for word in re.findall(WORD_PATTERN, part)
    ]
    if not any(mandatory for _, mandatory in tokens):
        raise InputError(
            f"a template of {template.label} has no key phrase in square brackets"
        )
    return tokens


def _find_candidate_positions(words: Column, terms: list[list[dict]]) -> Column:
    """Return positions where all of a template's indexed words match, encoded as `start * n_templates + template`."""
    n_templates = len(terms)
    indexes = [defaultdict(list) for _ in range(INDEXED_WORDS)]
    for template, template_terms in enumerate(terms):
        mandatory_terms = [term for term in template_terms if term["mandatory"]]
        for rank, index in enumerate(indexes):
            term = mandatory_terms[rank % len(mandatory_terms)]
            index[term["word"]].append(template - term["position"] * n_templates)

    def lookup_candidates(positions: Column, index: dict[str, list[int]]) -> Column:
        postings = collection_literal(index, "map<string, array<bigint>>")
        candidate_lists = transform(
            positions,
            lambda pos: transform(
                postings[words[pos]], lambda posting: pos * n_templates + posting
            ),
        )
        return flatten(
            F.filter(candidate_lists, lambda candidates: candidates.isNotNull())
        )

    rare_words = sorted(set().union(*indexes))
    rare_positions = transform(
        words, lambda word, pos: when(word.isin(rare_words), pos.cast("bigint"))
    )
    return bind_once(
        F.filter(rare_positions, lambda pos: pos.isNotNull()),
        lambda positions: reduce(
            array_intersect, [lookup_candidates(positions, index) for index in indexes]
        ),
    )
