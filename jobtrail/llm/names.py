"""Personal name reference data for PII detection and surrogate generation."""

from dataclasses import dataclass

FEMALE, MALE = "female", "male"


@dataclass(frozen=True)
class Script:
    """Common given names in a writing system, and components for generating synthetic names.

    Each mapping is keyed by the name's conventional gender, with ``None`` for unknown.
    """

    consonants: str
    vowels: str
    given_names: dict[str, str]
    given_endings: dict[str | None, str]
    surname_endings: dict[str | None, str]


SCRIPTS = {
    "LATIN": Script(
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        given_names={
            FEMALE: """alice amelia anna barbara camille carmen charlotte claire elena elizabeth
                emily emma fatima hannah isabel jane jennifer jessica julia laura linda lucía
                margaret maria maría marie mary olivia patricia priya sarah sophie susan ursula""",
            MALE: """ahmed antonio carlos charles daniel david diego françois george hans henry
                jacques james javier john josé joseph juan klaus luis matthew michael miguel
                mohammed paul peter pierre rahul richard robert stefan thomas william""",
        },
        given_endings={
            FEMALE: "lia na ria lina",
            MALE: "rio nus rik ldo",
            None: "n l r",
        },
        surname_endings={None: "ton ley rez man rd"},
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрстф",
        vowels="аеиоу",
        given_names={
            FEMALE: "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
        given_endings={FEMALE: "на лия слава", MALE: "мир слав дий", None: "ша ня"},
        surname_endings={
            FEMALE: "нова лева кина",
            MALE: "нов лев кин",
            None: "ненко вич",
        },
    ),
    "GREEK": Script(
        consonants="βγδζκλμνπρτφ",
        vowels="αειου",
        given_names={
            FEMALE: "άννα γεωργία ελένη κατερίνα μαρία σοφία",
            MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης",
        },
        given_endings={FEMALE: "νία ρίνα λη", MALE: "νος λης ρίας", None: "λι νι"},
        surname_endings={FEMALE: "πούλου δάκη", MALE: "πουλος δάκης", None: "γλου"},
    ),
}

GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}

# Honorifics that precede a name.
_TITLES_BY_GENDER = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία",
    MALE: "Mr Herr Monsieur Señor Sr Господин Κύριος",
    None: "Dr Prof Mx",
}
TITLES = {
    title.lower(): gender
    for gender, titles in _TITLES_BY_GENDER.items()
    for title in titles.split()
}

# Regex for self-introduction phrases, such as "my name is".
INTRODUCTION_PATTERN = "(?i:my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|меня зовут|με λένε)"
