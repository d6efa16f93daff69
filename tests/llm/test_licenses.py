import random
import re
from collections import Counter

import pytest

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    make_random_text,
    write_documents,
)
from tidegauge.llm.licenses import NOTICES, PHRASES, license_report, scan_licenses


def reference_words(text):
    return [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def reference_matches(words, notices=NOTICES, min_percent=90, stride=40):
    templates = [(label, set(reference_words(notice))) for label, notice in notices]
    windows = [
        (start, set(words[start : start + 2 * stride]))
        for start in range(0, len(words), stride)
    ]
    return sorted(
        (start, label, len(template & window) / len(template))
        for start, window in windows
        for label, template in templates
        if 100 * len(template & window) >= min_percent * len(template)
    )


def reference_report(document):
    words = reference_words(document["text"])
    phrase_hits = [
        (start, label)
        for phrase, label in PHRASES.items()
        for phrase_words in [phrase.split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    matches = reference_matches(words)
    starts = [start for start, _ in phrase_hits]
    base_labels = {label for _, label in phrase_hits}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (base_labels, base_labels | {label for _, label, _ in matches})
    ]
    score = max(
        [float(bool(phrase_hits)), *(containment for *_, containment in matches)]
    )
    first = min(starts, default=None)
    last = max(starts, default=None)
    return document["doc_id"], len(words), len(phrase_hits), first, last, *labels, score


def test_sample_corpus_matches_reference(spark, corpus_dir, corpus):
    report = license_report(spark, corpus_dir).collect()
    assert Counter(map(tuple, report)) == Counter(map(reference_report, corpus))
    assert any(row.labels != row.base_labels for row in report)


LICENSE_MENTION_DOCS = [
    {"doc_id": 20, "text": "CC-BY cc_by cc cc\nBY. MIT Licenses, émit license, mit"},
    {
        "doc_id": 21,
        "text": make_random_text(30_000, seed=6) + " GNU General Public LICENSE",
    },
]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents() + LICENSE_MENTION_DOCS, []],
    ids=["odd", "empty"],
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    report = license_report(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(map(tuple, report)) == Counter(map(reference_report, rows))


def test_detects_reworded_notice_in_comment(spark):
    notice = "# Permission is granted, free of charge, to any\n# person getting a copy of this software and its\n"
    text = f"{make_random_text(70, seed=7)}\n{notice}# associated documentation files."
    (row,) = scan_licenses(
        spark.createDataFrame([(1, text)], ["doc_id", "text"]), min_percent=85
    ).collect()
    assert row.places == [] and [tuple(match) for match in row.matches] == [
        (40, "mit", 17 / 19)
    ]


def test_detects_long_notices_at_any_offset_without_short_notice_false_positives(spark):
    # Synthetic license notices.
    long_notices = {
        f"long-{n_words}": make_random_text(n_words, seed=n_words)
        for n_words in (60, 89, 400)
    }
    rows = [
        (label, f"{'pad ' * offset}{text} pad")
        for label, text in long_notices.items()
        for offset in range(41)
    ]
    rows.append(("scattered", f"all {'pad ' * 100}rights {'pad ' * 100}reserved"))
    notices = [*long_notices.items(), ("short", "All rights reserved")]
    result = scan_licenses(
        spark.createDataFrame(rows, ["doc_id", "text"]), notices
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert {match.label for match in row.matches if match.containment == 1} == {
            row.doc_id
        } - {"scattered"}


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_filters_do_not_drop_matches(spark, percent):
    rng = random.Random(percent)
    notices = [
        (f"notice-{i}", make_random_text(rng.randint(3, 14), seed=i, n_types=25))
        for i in range(10)
    ]
    texts = [
        make_random_text(
            rng.randint(0, 60), seed=100 + i, n_types=rng.choice([12, 25, 60])
        )
        for i in range(300)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), ["doc_id", "text"])
    result = scan_licenses(docs, notices, min_percent=percent, stride=15).collect()
    expected = [
        reference_matches(reference_words(text), notices, percent, stride=15)
        for text in texts
    ]
    assert [
        list(map(tuple, row.matches)) for row in sorted(result)
    ] == expected and any(expected)


def test_detects_phrase_at_end_of_huge_text(spark, tmp_path):
    text = make_huge_text()
    n_words = len(reference_words(text))
    (row,) = license_report(
        spark, write_documents(tmp_path, [{"doc_id": 1, "text": f"{text} MIT License"}])
    ).collect()
    assert row[:7] == (1, n_words + 2, 1, n_words, n_words, "mit", "mit")
