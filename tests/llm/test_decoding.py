from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobscope.llm.decoding import decode_layers
from jobscope.llm.secret_scan import MAX_INFLATED_BYTES, find_secrets

# Fake credential, used only for testing.
ASSIGNMENT = "password  =  NotARealValue42"

CHAR_ENCODERS = (
    str,
    lambda char: f"%{ord(char):02X}",
    lambda char: f"\\u{ord(char):04X}",
    lambda char: quote(f"&#{ord(char)};"),
    lambda char: f"&#37;{ord(char):02X}",
)


def find_secret_assignments(text: str) -> set[str]:
    return {
        text[finding.start : finding.end]
        for finding in find_secrets([text])[0]
        if finding.kind == "assign"
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(0, len(ASSIGNMENT) - 1), st.sampled_from(CHAR_ENCODERS), max_size=6
    )
)
def test_detects_secret_with_arbitrary_escaped_characters(encoders_by_index):
    encoded = "".join(
        encoders_by_index.get(i, str)(char) for i, char in enumerate(ASSIGNMENT)
    )
    assert encoded in find_secret_assignments(
        f"a %41 b c d e f {encoded} g h i j k &amp; l"
    )


def test_detects_secret_with_zero_width_spaces_between_key_and_escaped_value():
    encoded = ASSIGNMENT.replace("  ", " \N{ZWSP} \N{ZWSP} \N{ZWSP} ").replace(
        "N", "%4E"
    )
    assert encoded in find_secret_assignments(f"a b c {encoded} d e f")


@pytest.mark.parametrize(
    "nested", ["%" + "25" * 9 + "41", "%" + "25" * 5 + "41 a+b &" + "amp;" * 5]
)
def test_deeply_nested_encoding_does_not_duplicate_surrounding_text(nested):
    data = f"{'word ' * 5000}{nested}{' word' * 5000}".encode()
    layers = [layer.data for layer, _ in decode_layers(data, MAX_INFLATED_BYTES)]
    assert any(b" A " in layer for layer in layers)
    assert sum(map(len, layers)) < 1.5 * len(data)
