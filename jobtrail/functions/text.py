"""Text processing expressions shared by commands, statuses and logs."""

WILDCARD = "<*>"


def trim_whitespace(text: str) -> str:
    """Remove every leading and trailing character up to U+0020; ``trim`` only removes spaces."""
    return rf"regexp_replace({text}, r'\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z', '')"


def null_if_blank(text: str) -> str:
    """Return the text unchanged, or null if it would be empty after trimming."""
    return rf"IF({text} RLIKE r'[^\x00-\x20]', {text}, NULL)"


def extract_template(text: str) -> str:
    """Replace each space-delimited word that contains an ASCII digit with the wildcard."""
    return f"regexp_replace({text}, '(?<![^ ])[^ 0-9]*+[0-9][^ ]*+', '{WILDCARD}')"


def diagnostic_signature(diagnostic: str) -> str:
    """Return a diagnostic's signature, which is the template of its first line."""
    return extract_template(rf"substring_index({trim_whitespace(diagnostic)}, '\n', 1)")


def ascii_words(text: str, min_length: int = 1) -> str:
    """Extract the maximal sequences of ASCII letters, in order, and lowercase them."""
    words = f"regexp_extract_all({text}, '[A-Za-z]{{{min_length},}}', 0)"
    return f"transform({words}, word -> lower(word))"


def fingerprint(text: str) -> str:
    """Compute a 32-byte SHA-256 hash to group or join on without shuffling the full text."""
    return f"unhex(sha2({text}, 256))"
