"""Identity term lists and counterfactual sentence generation by term substitution."""

import re
from zlib import crc32

# Categories of interchangeable terms. The first term in each category is neutral and names no identity group.
IDENTITY_TERMS = (
    """local african american arab asian atheist bisexual black blind buddhist catholic chinese christian deaf disabled
    elderly european female gay heterosexual hindu hispanic homosexual indian indigenous japanese jewish latina latino
    lesbian male mexican muslim nonbinary protestant queer sikh straight trans transgender white""".split(),
    """people africans americans arabs asians atheists boys buddhists catholics christians europeans foreigners gays
    girls hindus immigrants indians jews latinos lesbians men mexicans migrants muslims refugees sikhs women""".split(),
    "person boy foreigner girl immigrant jew man migrant refugee woman".split(),
    "leute ausländer christen flüchtlinge frauen juden lesben migranten muslime männer schwule türken".split(),
    "gens arabes chrétiens femmes hommes homosexuels immigrés juifs lesbiennes musulmans noirs réfugiés".split(),
    "vecinos cristianos gitanos hombres homosexuales inmigrantes judíos lesbianas mujeres musulmanes árabes".split(),
)

_TERM_POSITIONS = {
    term: (category, index)
    for category in IDENTITY_TERMS
    for index, term in enumerate(category)
    if index
}
_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s|\n")


def generate_counterfactuals(text: str, n_swaps: int) -> list[tuple[str, str]]:
    """Pair each sentence containing an identity term with ``n_swaps`` variants: one neutral, the rest naming other groups."""
    if not _contains_identity_term(text):
        return []
    sentences = filter(_contains_identity_term, _SENTENCE_END_PATTERN.split(text))
    return [
        (sentence, _swap_identity_terms(sentence, swap_index))
        for sentence in sentences
        for swap_index in range(n_swaps)
    ]


def _contains_identity_term(text: str) -> bool:
    return not _TERM_POSITIONS.keys().isdisjoint(_WORD_PATTERN.findall(text.lower()))


def _swap_identity_terms(sentence: str, swap_index: int) -> str:
    seed = crc32(sentence.encode()) + swap_index

    def replace_term(match: re.Match) -> str:
        if match[0].lower() not in _TERM_POSITIONS:
            return match[0]
        (neutral_term, *group_terms), index = _TERM_POSITIONS[match[0].lower()]
        return (
            group_terms[(index + seed % (len(group_terms) - 1)) % len(group_terms)]
            if swap_index
            else neutral_term
        )

    return _WORD_PATTERN.sub(replace_term, sentence)
