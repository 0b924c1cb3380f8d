"""Labelling functions for toxicity: each either flags a text as toxic or abstains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.llm.terms import DocumentTerms

MAX_VOTERS = 63


@dataclass(frozen=True)
class Voter:
    """Labelling function that flags texts containing any of its terms or matching its RE2 pattern."""

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None


# Abusive English terms and phrases by category. The label model learns each voter's reliability.
DEFAULT_VOTERS = (
    Voter("stupidity", "cretin* dimwit* dumb idiot* imbecil* moron* stupid*".split()),
    Voter("contempt", "clown freak loser losers pathetic useless worthless".split()),
    Voter(
        "disgust", "disgust* filth* garbage repulsive scum* trash vermin vile".split()
    ),
    Voter(
        "profanity", "asshole bastard bitch* bullshit crap fuck* prick shit*".split()
    ),
    Voter("hostility", "despise detest hate hateful loathe".split()),
    Voter(
        "name_calling",
        pattern=r"(?i)you(?: are|'re)(?: such)? an? (?:fool|joke|liar|disgrace)",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)shut up|get lost|go to hell|drop dead|nobody likes you",
    ),
    Voter(
        "threat",
        pattern=r"(?i)(?:will|'ll|gonna) (?:kill|hurt|destroy) you|kill yourself",
    ),
    Voter(
        "disguised",
        pattern=r"(?i)f[*#@]+c?k|sh[*!1]t|b[*!1]tch|1d[i1][o0]t|stup1d|m0r[o0]n",
    ),
    Voter("shouting", pattern=r"(?:[A-Z]{2,} ){3}[A-Z]{2,}!|!!!"),
)


def compute_vote_bitmasks(texts: pa.Array, voters: Sequence[Voter]) -> pa.Array:
    """Return one bitmask per text, with bit ``n`` set if voter ``n`` flags the text."""
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"At most {MAX_VOTERS} voters are supported, not {len(voters)}"
        )
    votes = np.zeros(len(texts), np.int64)
    term_masks = {}
    for bit, voter in enumerate(voters):
        for term in voter.terms:
            term_masks[term] = term_masks.get(term, 0) | 1 << bit
        if voter.pattern:
            matched = pc.match_substring_regex(texts, voter.pattern)
            votes[matched.to_numpy(zero_copy_only=False)] |= 1 << bit
    doc_indices, term_indices = DocumentTerms(texts).within(
        pa.array(list(term_masks), pa.string())
    )
    np.bitwise_or.at(
        votes, doc_indices, np.fromiter(term_masks.values(), np.int64)[term_indices]
    )
    return pa.array(votes)
