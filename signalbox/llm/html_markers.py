"""Format list item markers: bullets, numbers, letters and Roman numerals."""

from string import ascii_lowercase

# Maps a list's HTML ``type`` attribute to the equivalent CSS list style.
LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
LIST_STYLES = frozenset(
    [
        *LIST_TYPES.values(),
        "lower-latin",
        "upper-latin",
        "disc",
        "circle",
        "square",
        "none",
    ]
)

_ROMAN_DIGITS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}
_MAX_ROMAN = 3999


def format_marker(style: str, number: int) -> str:
    """Format a marker in one of the ``LIST_STYLES``, using decimal for out-of-range numbers."""
    if style == "none":
        return ""
    if style in ("disc", "circle", "square"):
        return "- "
    case, _, system = style.partition("-")
    if system in ("alpha", "latin") and number > 0:
        numeral = _to_alphabetic(number)
    elif system == "roman" and 0 < number <= _MAX_ROMAN:
        numeral = _to_roman(number)
    else:
        numeral = str(number)
    return f"{numeral.upper() if case == 'upper' else numeral}. "


def _to_alphabetic(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(ascii_lowercase))
    return (_to_alphabetic(quotient) if quotient else "") + ascii_lowercase[remainder]


def _to_roman(number: int) -> str:
    numeral = ""
    for digit, value in _ROMAN_DIGITS.items():
        count, number = divmod(number, value)
        numeral += digit * count
    return numeral
