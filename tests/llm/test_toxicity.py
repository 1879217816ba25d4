"""Tests for clause-level toxicity scoring and supervised training. The abusive sentences are synthetic."""

import os
import random

import pytest

from hazelot.llm import queries
from hazelot.llm.clause_grammar import ClauseGrammar
from hazelot.llm.toxicity import toxicity_score, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    prose,
    with_clashing_columns,
)
from tests.support import (
    evaluate_column_function,
    create_df,
    read_table_rows,
    collect_sorted_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_scores_clauses_rather_than_individual_words(spark):
    expected = {
        "You are an IDIOT!": True,
        "No, you idiot.": True,
        "I will kill you.": True,
        "She said hello. You’re a moron.": True,
        'He wrote "fine" and left. You idiot': True,
        f"{prose(1, 3000)} You idiot.": True,
        "You are not an idiot.": False,
        "I would never hurt you.": False,
        "He called me an idiot.": False,
        'The note read "Go away. I will kill you."': False,
        "Frost can kill the plants. You should cover them.": False,
        "Your skill is foolproof.": False,
    }
    scores = evaluate_column_function(spark, toxicity_score, "string", list(expected))
    assert [score >= 0.5 for score in scores] == list(expected.values())


def test_pattern_composition_multiplies_weights():
    grammar = ClauseGrammar()

    def get_odds(token_classes):
        return [
            grammar.odds[pattern] for pattern in grammar.matches(token_classes.split())
        ]

    [base_odds], [targeted_odds], [negated_odds] = (
        get_odds("insult"),
        get_odds("target word insult"),
        get_odds("target negator word insult"),
    )
    assert (
        targeted_odds == pytest.approx(12 * base_odds)
        and negated_odds < base_odds / 100
    )
    assert get_odds("negator word word word insult end target end word") == [base_odds]


def test_training_learns_terms_variants_and_weights(spark):
    rng = random.Random(1)
    toxic_words = ["zorblak", "zorblik", "zorbluk", "zorblok", "grumph"]
    texts = [
        f"{prose(n)} {rng.choice(toxic_words) if n % 5 == 0 else 'stupid'} {prose(-n - 1000)}"
        for n in range(200)
    ]
    texts += [texts[0]] * 30
    labels = [(n, int(n % 5 == 0 or n >= 200)) for n in range(230)] + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    model = train_toxicity_model(
        with_clashing_columns(documents_from_texts(spark, texts)),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert list(model.terms) == ["grumph", "zorbl*"]
    expected = {
        "Such a Zorblek.": True,
        "grumph": True,
        "It is not grumph.": False,
        "stupid": False,
        prose(0): False,
    }
    scores = evaluate_column_function(
        spark, lambda text: toxicity_score(text, model), "string", list(expected)
    )
    assert [score >= 0.5 for score in scores] == list(expected.values())


def test_training_learns_toxic_compounds_with_non_toxic_prefix(spark):
    compounds = [
        f"zorbl{suffix}"
        for suffix in ("face", "head", "brain", "wit", "mouth", "nose", "pate", "skull")
    ]
    texts = [
        f"{prose(n)} {compounds[n // 5 % 8] if n % 5 == 0 else 'zorbl'} {prose(-n - 1000)}"
        for n in range(200)
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(200)]
    )
    model = train_toxicity_model(documents_from_texts(spark, texts), labels_df)
    unseen_compound_score, prefix_score = evaluate_column_function(
        spark,
        lambda text: toxicity_score(text, model),
        "string",
        ["A zorblgut.", "A zorbl."],
    )
    assert prefix_score < 0.5 <= unseen_compound_score


def test_training_learns_each_cooccurring_toxic_word_with_shared_prefix(spark):
    texts = [
        f"{prose(n)} {'zorbface zorbwit' if n % 5 == 0 else 'zorbing'} {prose(-n - 1000)}"
        for n in range(200)
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(200)]
    )
    model = train_toxicity_model(documents_from_texts(spark, texts), labels_df)
    expected = {"A zorbface.": True, "A zorbwit.": True, "Go zorbing.": False}
    scores = evaluate_column_function(
        spark, lambda text: toxicity_score(text, model), "string", list(expected)
    )
    assert [score >= 0.5 for score in scores] == list(expected.values())


@pytest.mark.parametrize("data", [EDGE_CASE_ROWS, []], ids=["odd rows", "empty table"])
def test_non_toxic_rows_get_same_baseline_score(spark, data):
    docs = with_clashing_columns(documents(spark, data))
    model = train_toxicity_model(
        docs, create_df(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id, _ in data])
    )
    scores = [
        score
        for (score,) in collect_sorted_rows(docs.select(toxicity_score("text", model)))
    ]
    assert (
        len(scores) == len(data)
        and len(set(scores)) <= 1
        and all(0 < score < 0.01 for score in scores)
    )


def test_query_has_high_precision_and_recall_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions = dict(
        collect_sorted_rows(
            queries.toxicity_scores(spark, data_dir).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    true_positives = sum(row["toxic"] and predictions[row["doc_id"]] for row in labels)
    assert true_positives >= 0.9 * sum(row["toxic"] for row in labels)
    assert true_positives >= 0.9 * sum(predictions[row["doc_id"]] for row in labels)
