from hypothesis import given, settings
from hypothesis import strategies as st

from millpond.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    WordSequence,
    split_words,
)

TEXT_FRAGMENTS = [
    b"a",
    b"A",
    b"\0",
    b" ",
    b"\n",
    b"-",
    "é".encode(),
    b"1234567",
    b"x" * 31,
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(b"".join), max_size=5
)


@settings(deadline=None, database=None, max_examples=300)
@given(texts, st.sampled_from([ALPHANUMERIC_TABLE, WHITESPACE_TABLE]))
def test_hashes_match_only_for_equal_words(texts, translation_table):
    words = WordSequence(texts, translation_table)
    words_per_text = [split_words(text, translation_table) for text in texts]
    all_words = sum(words_per_text, [])
    assert words.counts.tolist() == list(map(len, words_per_text))
    assert [
        words.passage(position, position + 1) for position in range(len(words.hashes))
    ] == all_words
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )
