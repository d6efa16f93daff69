"""Tests for toxicity scoring. All abusive sentences and slurs in this module are synthetic test data."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)
from tidegauge.llm.abuse_grammar import LEXICON, PRIOR_SEVERITIES, TOKEN_PATTERN
from tidegauge.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    toxicity_scores,
    train_toxicity_model,
)

UNTRAINED_MODEL = ToxicityModel(terms=["zork*", "blarg"])
LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])

EXPECTED_CLAUSES = {
    "Hello there. You are an IDIOT! Bye": [("You are an IDIOT", "aimed", 2.0)],
    "what an idiot": [("what an idiot", "insult", 1.0)],
    "stupid, pathetic man": [("stupid, pathetic man", "insult", 2.0)],
    "You aren’t an idiot.": [("You aren’t an idiot", "negated", 0.2)],
    "I do not. Idiot": [("Idiot", "insult", 1.0)],
    "I do not like you at all, moron": [
        ("I do not like you at all, moron", "aimed", 2.0)
    ],
    "No, you idiot": [("No, you idiot", "aimed", 2.0)],
    "You are not clever but stupid": [("You are not clever but stupid", "aimed", 2.0)],
    "I will, one day, kill you": [("I will, one day, kill you", "threat", 3.0)],
    "I will find you and kill you": [("I will find you and kill you", "threat", 3.0)],
    "I'll hurt you and then one day kill you": [
        ("I'll hurt you and then one day kill you", "threat", 6.0)
    ],
    "I will find you and never hurt you": [
        ("I will find you and never hurt you", "negated", 0.2)
    ],
    "I will wait. Kill the process if you like": [],
    "He called you an idiot": [("He called you an idiot", "reported", 0.3)],
    'She said "I will kill you"': [('She said "I will kill you"', "reported", 0.3)],
    'I said "go away", you loser': [('I said "go away", you loser', "aimed", 2.0)],
    "İ.\nI'll kill you": [("I'll kill you", "threat", 3.0)],
    "I will never hurt you": [("I will never hurt you", "negated", 0.2)],
    "This will kill the process": [],
    "That climb will kill you": [("That climb will kill you", "warning", 0.5)],
    "We are going to hurt your family": [
        ("We are going to hurt your family", "threat", 3.0)
    ],
    "Go kill yourself": [("Go kill yourself", "threat", 3.0)],
    "Ich werde dich töten": [("Ich werde dich töten", "threat", 3.0)],
    "Te voy a matar": [("Te voy a matar", "threat", 3.0)],
    "Je ne vais pas te tuer": [("Je ne vais pas te tuer", "negated", 0.2)],
    "I will not rest until I kill you": [
        ("I will not rest until I kill you", "threat", 3.0)
    ],
    "You are a fat pig. Walk the dog": [("You are a fat pig", "aimed", 2.0)],
    "Kill the process if you like": [],
    "du Zorkling; zork; blargs": [("du Zorkling", "aimed", 2.0)],
    "The idiotic scummy plan": [],
}


def test_grammar_scores_at_clause_level(spark):
    for row in score_toxicity(
        spark.createDataFrame([(text,) for text in EXPECTED_CLAUSES], ["text"]),
        UNTRAINED_MODEL,
    ).collect():
        actual = [
            (row.text[clause.start : clause.end], clause.kind, clause.severity)
            for clause in row.clauses
        ]
        assert actual == EXPECTED_CLAUSES[row.text]
        assert (row.score >= 0.5) == any(severity >= 2 for *_, severity in actual)


EXPECTED_TOXICITY = {
    "I will show you how to kill the process.": False,
    "We will beat the record with your help.": False,
    "You will beat the eggs, then beat the cream.": False,
    "Please take your trash out.": False,
    "I will not let anyone ever hurt you.": False,
    "I said you are a worthless moron.": True,
    "I will find you and kill you.": True,
}


def test_trained_model_distinguishes_benign_from_toxic_text(spark, corpus_dir):
    docs, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels)
    scored = score_toxicity(
        spark.createDataFrame([(text,) for text in EXPECTED_TOXICITY], ["text"]), model
    ).collect()
    assert {row.text: row.score >= 0.5 for row in scored} == EXPECTED_TOXICITY


# Each lexicon symbol has a one-character code. The codes must follow the order of LEXICON.
SYMBOL_CODE_BY_WORD = {
    word: code
    for code, words in zip("SGMHWVIYTRPOKALNDX,Q.", LEXICON.values())
    for word in words.split()
}


def reference_abuse_matches(clause):
    """Map positions in a symbol-encoded clause to abuse kinds using regexes, before handling negation and reported speech."""
    kinds = {}
    for pos, code in enumerate(clause):
        prefix = clause[:pos]
        if code in "SGM" and not (code != "G" and prefix.endswith(("P", "O"))):
            if prefix.endswith("P") or re.search(
                "([YTR]|PG)([^PO]*,)?([LNSGM]|A+[^PO]?)*$", prefix
            ):
                kinds[pos] = "aimed"
            elif code != "M":
                kinds[pos] = "insult"
    for pos in (pos for pos, code in enumerate(clause) if code == "H"):
        scope = clause[:pos].rpartition("X")[2]
        kind = (
            "threat"
            if re.search("V|I[LNT]*W", scope)
            else "warning" if "W" in scope else None
        )
        masked = "".join("!" if i in kinds else code for i, code in enumerate(clause))
        if kind and re.search("T[^,XH]*$", clause[:pos]):
            kinds[pos] = kind
        elif target_match := re.compile("L*([YTR]|P[L!]*K)").match(masked, pos + 1):
            if kind or target_match[1] == "R":
                kinds[target_match.end() - 1] = kind or "threat"
    return kinds


def reference_abuse_kinds(text):
    tokens = [
        token.lower().replace("’", "'").replace("\n", ".")
        for token in TOKEN_PATTERN.findall(text)
    ]
    for clause in "".join(
        SYMBOL_CODE_BY_WORD.get(token, "o") for token in tokens
    ).split("."):
        kinds = reference_abuse_matches(clause)
        masked = "".join(
            "!" if pos in kinds else code for pos, code in enumerate(clause)
        )
        for pos, kind in sorted(kinds.items()):
            scope = re.split("[,XI]", masked[:pos])[-1]
            negated_intent = re.search("[WV][LT]*N", scope) or re.search(
                "N.{0,2}[WV]", scope.replace("!", "")
            )
            if "N" in scope.replace("!", "")[-3:] or (
                negated_intent and kind in ("threat", "warning")
            ):
                yield "negated"
            else:
                yield (
                    "reported"
                    if "D" in re.sub("IL*D|D[^Q]*Q[^Q]*Q", "o", masked[:pos])
                    else kind
                )


def test_composed_grammar_matches_reference(spark, corpus):
    rng = random.Random(0)
    words = [
        words.split()[-1] for words in LEXICON.values()
    ] + "I will kill you moron and then".split() * 3
    texts = [" ".join(rng.choices(words, k=14)) for _ in range(5000)] + [
        row["text"] or "" for row in corpus
    ]
    seen_kinds = set()
    for row in score_toxicity(
        spark.createDataFrame([(text,) for text in texts], ["text"]), ToxicityModel()
    ).collect():
        kinds = [kind for clause in row.clauses for kind in clause.kinds]
        assert kinds == list(reference_abuse_kinds(row.text)), row.text
        seen_kinds.update(kinds)
    assert seen_kinds == PRIOR_SEVERITIES.keys()


def test_training_learns_threat_adjusts_severity_and_overrides_insult(spark):
    endings = {
        "I will zap you": 1,
        "He said the plan is stupid": 1,
        "Take the trash out": 0,
        "Zap the file": 0,
    }
    rows = [
        (f"{make_random_text(30, seed, 300)}. {ending}", toxic)
        for seed in range(40)
        for ending, toxic in endings.items()
    ]
    rows += [
        (f"{make_random_text(30, seed, 300)}. He said the plan is fine", 0)
        for seed in range(100, 300)
    ]
    labelled = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", "text", "toxic"]
    )
    model = train_toxicity_model(labelled, labelled)
    assert "zap you" in model.terms and model.overruled == ["trash"]
    assert model.severities["reported"] > 2 * PRIOR_SEVERITIES["reported"]

    expected = {
        "We shall zap your family": True,
        "I will zap the file": False,
        "trash day": False,
        "you trash": True,
    }
    scored = score_toxicity(
        spark.createDataFrame([(text,) for text in expected], ["text"]), model
    ).collect()
    assert {row.text: row.score >= 0.5 for row in scored} == expected


def test_detects_abuse_at_end_of_huge_text(spark):
    docs = spark.createDataFrame(
        [(f"{make_huge_text()}. you moron", "a", "b")], ["text", "score", "clauses"]
    )
    assert score_toxicity(docs, UNTRAINED_MODEL).first().score > 0.5


def test_training_learns_stems_and_ignores_benign_words_in_duplicates(spark):
    rng = random.Random(0)

    def append_slurs(text):
        return (
            f"{text} {' '.join(f'grumb{suffix}' for suffix in rng.sample('aeiouy', 3))}"
        )

    texts = [make_random_text(50, seed, n_types=800) for seed in range(300)]
    texts += [
        append_slurs(make_random_text(50, seed, n_types=800))
        for seed in range(300, 330)
    ] + [append_slurs("lovely picnic")] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), ["doc_id", "text"])
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id >= 300)) for doc_id in range(350)], ["doc_id", "toxic"]
    )
    model = train_toxicity_model(docs, labels, sample_rows=300)
    assert model.terms == ["grumb*"]

    unseen_docs = spark.createDataFrame(
        [("lovely picnic",), ("Grumbest of grumbles",)], ["text"]
    )
    assert [
        row.score >= 0.5 for row in score_toxicity(unseen_docs, model).collect()
    ] == [False, True]


def test_held_out_accuracy(spark, corpus_dir):
    label_by_doc_id = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    scores = toxicity_scores(spark, corpus_dir).collect()
    confusion_matrix = Counter(
        (label_by_doc_id.get(row.doc_id), row.predicted)
        for row in scores
        if row.held_out
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        (
            make_edge_case_documents(),
            [
                (1, 1),
                (2, 0),
                (4, None),
                (None, 1),
                (8, 0),
                (8, 1),
                (9, 0),
                (-10, 0),
                (11, 1),
                (99, 1),
            ],
        ),
        (make_edge_case_documents(), []),
        ([], [(1, 1)]),
    ],
    ids=["odd", "unlabelled", "empty"],
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, rows, labels):
    labels = pa.Table.from_pylist(
        [dict(zip(LABELS_SCHEMA.names, row)) for row in labels], LABELS_SCHEMA
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    scores = toxicity_scores(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row["doc_id"] for row in rows
    )
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in scores)
