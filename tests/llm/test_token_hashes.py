import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tidegauge.llm.token_hashes import hash_tokens

# Synthetic texts whose tokens differ only in null bytes, in the last byte or in the order of their 8-byte chunks.
SIMILAR_TOKEN_TEXTS = [
    "a a\0 a\0\0 \0 \0\0\0\0\0\0\0\0 \0\0\0\0\0\0\0\0\0",
    f"{'x' * 5000}a {'x' * 5000}b {'X' * 5000}A",
    "--------aaaaaaaabbbbbbbb --------bbbbbbbbaaaaaaaa",
]


@settings(deadline=None, database=None)
@example(SIMILAR_TOKEN_TEXTS)
@example(["", " ", "É é\x0b\x1cword\x85"])
@given(
    st.lists(
        st.text("aAbé\0 \t\n\r", max_size=40) | st.text("ab", max_size=20), min_size=1
    )
)
def test_token_hashes_are_consistent_and_do_not_collide(texts):
    tokenized_texts = [[*text.encode().lower().split(), b""] for text in texts]
    tokens = [token for text_tokens in tokenized_texts for token in text_tokens]
    hashes, prefixes, offsets = hash_tokens(pa.array(texts))

    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, tokenized_texts))
    assert prefixes.tolist() == [
        int.from_bytes(token[:8], "little") for token in tokens
    ]
    assert (
        len(set(zip(tokens, hashes.tolist(), strict=True)))
        == len(set(tokens))
        == len(set(hashes.tolist()))
    )
