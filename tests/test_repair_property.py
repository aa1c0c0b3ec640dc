"""Property: repair undoes one or two rounds of UTF-8-read-as-Latin-1 corruption."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnlens.functions.text import repair_text

# Generated text mixes ASCII with Latin-1 letters, the alphabet that corruption affects.
LATIN = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0xFF,
                                       blacklist_categories=("Cc",)), min_size=0, max_size=12)


def corrupt(s: str, times: int) -> str:
    for _ in range(times):
        s = s.encode("utf-8").decode("latin-1")
    return s


def repaired_is_valid_target(s: str) -> bool:
    # A correct value whose Latin-1 bytes happen to be valid UTF-8 is ambiguous by construction.
    try:
        s.encode("latin-1").decode("utf-8")
        return any(ord(c) > 0x7F for c in s) is False
    except UnicodeDecodeError:
        return True


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(LATIN, min_size=1, max_size=20))
def test_repair_round_trip(spark, values):
    originals = [v for v in values if repaired_is_valid_target(v)]
    if not originals:
        return
    rows = [(corrupt(v, k),) for v in originals for k in (0, 1, 2)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(repair_text("s")).collect()]
    assert got == [v for v in originals for _ in (0, 1, 2)]
