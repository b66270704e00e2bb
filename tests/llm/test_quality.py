"""Line rules on prose in scripts with sentence marks of their own."""

from __future__ import annotations

import pytest

from clinicflow.llm.quality import LineRules, has_sentence_mark, judge

# Plain sentences made up for the test.
PROSE = {
    "Urdu": "میں آج صبح اپنے بھائی کے ساتھ بازار گیا اور وہاں سے تازہ پھل خریدے۔",
    "Amharic": "እኔ ዛሬ ጠዋት ከወንድሜ ጋር ወደ ገበያ ሄጄ ብዙ ትኩስ ፍራፍሬ እና አትክልት ገዛሁ።",
    "Armenian": "Ես այսօր առավոտյան եղբորս հետ գնացի շուկա և այնտեղից շատ թարմ միրգ գնեցի։",
}


@pytest.mark.parametrize("language", PROSE)
def test_full_stops_of_other_scripts_end_sentences(language):
    line = PROSE[language]
    assert len(line.split()) >= 12
    assert LineRules().failure(line) is None
    assert LineRules().failure(line[:-1]) == "punctuation"
    text = "\n".join(" ".join(f"{word}{i}" for word in line[:-1].split()) + line[-1] for i in range(5))
    assert judge(text, LineRules())[-3:] == (0, True, text)


def test_marks_are_terminators_only():
    assert all(has_sentence_mark(x) for x in ".!?;:…。！？؟।။។܀")
    assert not any(has_sentence_mark(x) for x in "aß9 ,-–()،、“”")
