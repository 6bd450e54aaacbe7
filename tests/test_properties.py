"""Property tests: the Avro codec round-trips any record of the wire types, and kickoff parsing
agrees with a brute-force reading of the ISO rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchline.functions.avro_container import ContainerReader, ContainerWriter, encode_record
from pitchline.operators import validation
from pitchline.schema import FIELDS

INT = st.integers(min_value=-(2**31), max_value=2**31 - 1)
LONG = st.integers(min_value=-(2**63), max_value=2**63 - 1)
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
_KIND = {"int": INT, "long": LONG, "string": TEXT, "boolean": st.booleans()}

record = st.fixed_dictionaries(
    {f.name: (_KIND[f.kind] if f.required else st.none() | _KIND[f.kind]) for f in FIELDS}
)


@settings(max_examples=300, deadline=None)
@given(record)
def test_codec_round_trip(row):
    writer = ContainerWriter()
    error, decoded = ContainerReader().decode(writer.container(encode_record(row)))
    assert error is None and decoded == row


@settings(max_examples=200, deadline=None)
@given(record, st.integers(min_value=0, max_value=400))
def test_cut_containers_never_decode_wrongly(row, cut):
    # Containers cut short on purpose, made up for the test.
    value = ContainerWriter().container(encode_record(row))
    error, decoded = ContainerReader().decode(value[: min(cut, len(value) - 1)])
    assert decoded is None and error in ("truncated", "not_avro")


_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(?:Z|[+-]\d{2}:\d{2})?")


def brute_force_kickoff(text):
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if not m or not text.isascii():
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
kickoff_text = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}" + (f"{sep}{h}:{mi}{s}{frac}" if sep else "") + zone,
        st.integers(min_value=1, max_value=9999), digits, digits,
        st.sampled_from(["", " ", "T"]), digits, digits,
        st.sampled_from(["", ":00", ":59", ":60", ":07"]), st.sampled_from(["", ".5", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+02:00", "-05:30", " ", "\n"]),
    ),
    st.text(max_size=25),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(kickoff_text, min_size=300, max_size=300))
def test_kickoff_parsing_agrees_with_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "starting_at string")
    for r in validation.coerce_kickoff(df).collect():
        expected = brute_force_kickoff(r["starting_at"])
        assert r["kickoff"] == expected, repr(r["starting_at"])
        assert r["kickoff_ok"] == (r["starting_at"] is None or expected is not None)
