"""Score toxicity by matching clauses against a weighted finite-state grammar.

'You are an idiot', 'you are not an idiot' and 'he called me an idiot' are different patterns with
different weights. Training on labelled documents learns additional abusive terms, in any language, and the
probability that a clause of each pattern makes its document toxic.
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    greatest,
    left,
    lit,
    lower,
    regexp_extract_all,
    replace,
    when,
    xxhash64,
)

from hazelot.llm.batches import BatchFunction, map_slices, sanitize_utf8
from hazelot.llm.clause_grammar import OFFENCES, ClauseGrammar
from hazelot.llm.frames import sample_labelled_texts
from hazelot.session import materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 5_000

# English words and punctuation for each token class in the grammar.
LEXICON = {
    "insult": "asshole bastard bitch cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid vermin worthless",
    "threat": "choke destroy hurt kill lynch murder punch shoot stab strangle torture",
    "target": "you you'd you'll you're you've your yours yourself yourselves",
    "negator": "ain't aren't can't didn't doesn't don't hardly isn't never no nobody not wasn't weren't won't wouldn't",
    "report": "alleged called calls claimed claims quoted reported said says shouted told writes wrote yelled",
    "quote": '" “ ” « »',
    "pause": ", :",
    "end": ". ! ? ;",
}

# A learned term is a word, or a stem followed by '*' that matches longer words with that prefix. The bare stem
# is a separate term, since a harmless word can be the prefix of abusive compounds.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|[.!?;,:"“”«»]""")
_SQL_WORD = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?"

_MIN_TOXIC_EXAMPLES = 3
_MIN_TOXIC_ODDS = 4
# A term in fewer toxic examples may occur by chance, so only examples that no other term covers add to its gain.
_SIGNIFICANCE_THRESHOLD = 6
# Prior strength: the grammar's default weight for a pattern is equivalent to this many labelled clauses.
_PRIOR_CLAUSES = 2.0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Learned ``terms`` with their token classes, and each clause pattern's toxicity probability (``risks``).

    An untrained model uses only the grammar's lexicon and default weights.
    """

    terms: Mapping[str, str] = field(default_factory=dict)
    risks: np.ndarray | None = None


def toxicity_score(
    text: Column | str, model: ToxicityModel = ToxicityModel()
) -> Column:
    """Return the probability that at least one clause anywhere in ``text`` makes it toxic.

    Texts with no offensive clause, including null and empty ones, all get the same small background risk. The
    score depends only on the text, so duplicate rows get equal scores. An empty table yields no scores.
    """

    def make_scorer() -> BatchFunction:
        counter = ClauseCounter(model.terms)
        log_nontoxic_probs = np.log1p(
            -(counter.prior_risks if model.risks is None else model.risks)
        )
        return lambda texts: pa.array(
            -np.expm1((counter(texts) * log_nontoxic_probs).sum(axis=1))
        )

    return map_slices(sanitize_utf8(text), make_scorer, "double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Learn up to ``max_terms`` terms and the pattern risks from a hash sample of up to ``max_examples`` documents.

    Texts are deduplicated and null labels are ignored. With no examples, the grammar's default weights are kept.
    """
    sample_df = sample_labelled_texts(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    examples = materialize(sample_df.groupBy("text").agg(F.max("label").alias("label")))
    terms = _learn_terms(examples, max_terms)

    def make_counter() -> BatchFunction:
        counter = ClauseCounter(terms)
        return lambda batch: pa.array(list(counter(batch)), pa.list_(pa.int64()))

    counts_df = examples.select(
        map_slices(sanitize_utf8("text"), make_counter, "array<bigint>").alias(
            "clauses"
        ),
        "label",
    )
    table = (
        counts_df.groupBy("clauses", "label")
        .count()
        .orderBy("clauses", "label")
        .limit(max_examples)
        .toArrow()
    )
    priors = ClauseCounter({}).prior_risks
    clause_counts = (
        pc.list_flatten(table["clauses"]).to_numpy().reshape(-1, len(priors))
    )
    return ToxicityModel(
        terms,
        _fit_risks(
            clause_counts, table["label"].to_numpy(), table["count"].to_numpy(), priors
        ),
    )


class ClauseCounter:
    """Counts each text's clauses by pattern. The harmless pattern is counted once to model the background risk."""

    def __init__(self, terms: Mapping[str, str]) -> None:
        self._grammar = ClauseGrammar()
        self.prior_risks = 1 - 1 / (1 + np.array(self._grammar.odds))
        self._classes = {
            word: token_class
            for token_class, words in LEXICON.items()
            for word in words.split()
        }
        self._classes |= terms
        self._finder = ahocorasick.Automaton()
        for term, token_class in self._classes.items():
            if token_class in OFFENCES:
                self._finder.add_word(term.removesuffix("*"), None)
        self._finder.make_automaton()
        self._stem_starts = {
            term[: _STEM_LENGTHS[0]] for term in terms if term.endswith("*")
        }

    def __call__(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros((len(texts), len(self.prior_risks)), np.int64)
        counts[:, 0] = 1
        for row, text in enumerate(texts.to_pylist()):
            for line in self._suspect_lines(text.lower().replace("’", "'")):
                for pattern in self._grammar.matches(
                    map(self._class_of, _TOKEN.findall(line))
                ):
                    counts[row, pattern] += 1
        return counts

    def _suspect_lines(self, text: str) -> Iterator[str]:
        """Yield lines that contain an offensive term as a substring. Other lines cannot match the grammar."""
        line_end = 0
        for match_end, _ in self._finder.iter(text):
            if match_end >= line_end:
                line_end = text.find("\n", match_end) % (len(text) + 1)
                yield text[text.rfind("\n", 0, match_end) + 1 : line_end]

    def _class_of(self, token: str) -> str:
        token_class = self._classes.get(token, "word")
        if (
            token_class in ("word", "insult")
            and token[: _STEM_LENGTHS[0]] in self._stem_starts
        ):
            stems = (
                f"{token[:length]}*"
                for length in reversed(_STEM_LENGTHS)
                if length < len(token)
            )
            return next(
                (self._classes[stem] for stem in stems if stem in self._classes),
                token_class,
            )
        return token_class


def _learn_terms(examples: DataFrame, max_terms: int) -> dict[str, str]:
    """Find words and stems that occur almost exclusively in toxic examples and together cover them."""
    tokens = regexp_extract_all(
        replace(lower("text"), lit("’"), lit("'")), lit(_SQL_WORD), 0
    )
    words_df = examples.select(
        xxhash64("text").alias("id"), "label", array_distinct(tokens).alias("words")
    )
    grammar_words = [
        word
        for token_class, words in LEXICON.items()
        if token_class != "insult"
        for word in words.split()
    ]
    words_df = words_df.select("id", "label", explode_outer("words").alias("word"))
    words_df = words_df.filter(~col("word").isin(grammar_words))
    stems = (
        when(F.length("word") > n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    term = explode(array("word", *stems)).alias("term")

    by_word = words_df.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    by_term = by_word.select(term, "toxic", "clean").dropna().groupBy("term")
    by_term = by_term.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic_terms = by_term.filter(
        col("toxic")
        >= greatest(lit(_MIN_TOXIC_EXAMPLES), _MIN_TOXIC_ODDS * col("clean"))
    )
    candidates = toxic_terms.orderBy(desc(col("toxic") - col("clean")), "term").limit(
        max_terms
    )

    matches = (
        words_df.filter("label = 1")
        .select("id", term)
        .join(broadcast(candidates), "term")
    )
    return _select_terms_greedily(
        matches.groupBy("term", "clean")
        .agg(collect_set("id").alias("examples"))
        .toArrow()
    )


def _select_terms_greedily(candidates: pa.Table) -> dict[str, str]:
    """Greedily select terms by weighted coverage of toxic examples, halving an example's weight each time it is covered.

    A harmless word that happens to occur in a few toxic texts has low gain, since the abusive terms are selected first.
    """
    example_ids, indices = np.unique(
        pc.list_flatten(candidates["examples"]).to_numpy(), return_inverse=True
    )
    end_offsets = np.cumsum(pc.list_value_length(candidates["examples"]).to_numpy())
    examples_by_term = dict(
        zip(
            candidates["term"].to_pylist(), np.split(indices, end_offsets), strict=False
        )
    )
    clean_counts = dict(
        zip(examples_by_term, candidates["clean"].to_pylist(), strict=True)
    )
    weights = np.ones(len(example_ids))
    min_gain = max(1.1, np.log1p(len(example_ids)) / 3)

    # A word and its stems are not independent evidence, so together they cover an example only once.
    selected: dict[str, list[str]] = defaultdict(list)

    def get_uncovered_examples(term: str) -> np.ndarray:
        covered = (
            examples_by_term[other]
            for other in selected[term[: _STEM_LENGTHS[0]]]
            if _terms_overlap(term, other)
        )
        return reduce(
            partial(np.setdiff1d, assume_unique=True), covered, examples_by_term[term]
        )

    def make_heap_entry(term: str) -> tuple:
        gains = weights[get_uncovered_examples(term)]
        gain = (
            gains.sum()
            if len(gains) >= _SIGNIFICANCE_THRESHOLD
            else np.floor(gains).sum()
        )
        return clean_counts[term] - gain, term.endswith("*"), -len(term), term

    heap = sorted(
        make_heap_entry(term)
        for term in examples_by_term
        if len(examples_by_term[term]) > 1
    )
    while heap and -heap[0][0] >= min_gain:
        cached_entry = heapq.heappop(heap)
        term = cached_entry[-1]
        if (current_entry := make_heap_entry(term)) == cached_entry:
            weights[get_uncovered_examples(term)] /= 2
            selected[term[: _STEM_LENGTHS[0]]].append(term)
        else:
            heapq.heappush(heap, current_entry)
    return {
        term: "suspect" if clean_counts[term] else "abuse"
        for term in sorted(chain(*selected.values()))
    }


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether either term is a wildcard stem that matches the other."""
    return any(
        stem.endswith("*") and covered.startswith(stem[:-1])
        for stem, covered in ((term, other), (other, term))
    )


def _fit_risks(
    clause_counts: np.ndarray,
    labels: np.ndarray,
    doc_counts: np.ndarray,
    priors: np.ndarray,
) -> np.ndarray:
    """Fit a noisy-OR model by expectation-maximization, attributing each toxic label across the document's clauses."""
    risks = priors
    pattern_counts = doc_counts @ clause_counts
    for _ in range(300):
        toxic_probs = -np.expm1(clause_counts @ np.log1p(-risks))
        expected_counts = risks * ((doc_counts * labels / toxic_probs) @ clause_counts)
        risks = (expected_counts + _PRIOR_CLAUSES * priors) / (
            pattern_counts + _PRIOR_CLAUSES
        )
    return risks
