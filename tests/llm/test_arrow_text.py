import pyarrow as pa
import pytest

from tidegauge.llm.arrow_text import iter_bounded_slices


@pytest.mark.parametrize(
    "lengths", [[], [0, 0], [3] * 20, [1, 100, 1], [100, 100], [10, 0, 10, 9, 9]]
)
def test_slices_preserve_rows_and_exceed_limit_by_at_most_one_text(lengths):
    texts = ["x" * length for length in lengths]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        part["text"].to_pylist() for part in iter_bounded_slices([batch, batch], 10)
    ]
    assert [text for part in slices for text in part] == texts * 2
    assert all(part and len("".join(part[:-1])) <= 10 for part in slices)


def test_text_crossing_size_limit_stays_in_current_slice():
    batch = pa.record_batch({"text": ["x" * 9, "y" * 9]})
    assert len(list(iter_bounded_slices([batch], 10))) == 1
