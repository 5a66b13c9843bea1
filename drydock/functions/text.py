"""Text normalisation: codes, natural-key matching and sea-state labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drydock.functions.parsing import as_text, strip_blanks

# Sea-state labels and their codes, tested in this order as substrings of the
# lower-cased label; the first hit wins, so 'muito calmo' precedes 'calmo'.
SEA_STATE_RULES: tuple[tuple[str, int], ...] = (
    ("muito calmo", 1),
    ("calmo", 2),
    ("moderado", 3),
    ("agitado", 4),
    ("tempest", 5),
)

# Status of a completed voyage and the home port, after match_text.
COMPLETED_STATUS = "concluida"
HOME_PORT = "figfoz"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: Column | str) -> Column:
    """Blanks removed at both ends (tabs too), upper-cased; no domain check."""
    return F.upper(strip_blanks(c))


def match_text(c: Column | str) -> Column:
    """Matching form of text: lower-cased, trailing spaces removed.

    Leading blanks and accents are significant; NULL stays NULL so that it
    matches nothing.
    """
    return F.lower(F.rtrim(col_(c)))


def map_sea_state(c: Column | str) -> Column:
    """Code 1-5 of a sea-state label, or NULL when no rule matches."""
    label = F.lower(as_text(c))
    expr = None
    for needle, code in SEA_STATE_RULES:
        expr = (F.when if expr is None else expr.when)(label.contains(needle), F.lit(code))
    return expr
