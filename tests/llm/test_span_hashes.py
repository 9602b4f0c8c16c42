"""Span hashes against the spans themselves."""

from hypothesis import given
from hypothesis import strategies as st

from lakesync.llm.span_hashes import PrefixHashes, fingerprint, likeness

TEXT = st.text("abé", max_size=40)


@given(TEXT, TEXT, st.integers(0, 40), st.integers(0, 40))
def test_common_extension(a, b, i, j):
    i, j = min(i, len(a)), min(j, len(b))
    want = next((n for n, (x, y) in enumerate(zip(a[i:], b[j:])) if x != y), min(len(a) - i, len(b) - j))
    assert PrefixHashes(a).common_extension(i, PrefixHashes(b), j) == want


def test_likeness_follows_shared_text():
    a = " ".join(str(i * i) for i in range(2000))
    b = " ".join(str(i * i + 7) for i in range(5000, 7000))
    assert likeness(fingerprint(a), fingerprint(a)) == 1
    assert likeness(fingerprint(a), fingerprint(b)) < 0.1 < 0.3 < likeness(fingerprint(a), fingerprint(a[:len(a) * 2 // 3] + b[:len(a) // 3]))
    assert fingerprint(None) == "" and likeness("", "") == 1 and likeness("", fingerprint("x")) == 0
