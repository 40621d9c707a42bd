"""Reference data on personal names and alphabets, for name detection and pseudonym generation."""

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Aisha Alice Amanda Andrea Anna Barbara Camille Carmen Catherine
        Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer
        Jessica Julia Karen Keiko Laura Leila Linda Lisa Lucía Margaret Maria Marie Mary María
        Michelle Monika Nathalie Olga Olivia Patricia Priya Rachel Sabine Sarah Sofia Sophie Sunita
        Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher
        Daniel David Edward François George Giovanni Hans Henry Hiroshi Ibrahim Ivan Jacques James
        Javier Jean John José Joseph Juan Jürgen Kevin Klaus Louis Luis Lukas Manuel Matthew Mehmet
        Michael Miguel Mohammed Muhammad Nicolas Omar Pablo Paul Peter Pierre Rahul Richard Robert
        Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): """Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана
        Татьяна""".split(),
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай
        Сергей""".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Templates for synthetic given names: a stem whose letters are randomised, and gendered suffixes.
INVENTED_NAMES = {
    ("Latin", "female"): ("balan", "a ette ia ina".split()),
    ("Latin", "male"): ("balan", "ard ert o us".split()),
    ("Cyrillic", "female"): ("балан", "а ина ия".split()),
    ("Cyrillic", "male"): ("балан", "ей ий ор".split()),
    ("Greek", "female"): ("βαλαν", "α η ια".split()),
    ("Greek", "male"): ("βαλαν", "ας ης ος".split()),
}

# Common family names that are rarely ambiguous, and those that begin a Chinese name.
FAMILY_NAMES = """Anderson Chen Davis Dubois Fernández Garcia García González Hernandez Ivanov
    Johnson Jones Khan Kowalski Kumar Lopez Martinez Müller Nguyen Patel Rodriguez Rossi Schmidt
    Schneider Sharma Silva Singh Smith Tanaka Thompson Wang Williams Wilson Zhang""".split()
HAN_FAMILY_NAMES = "王李张刘陈杨赵吴徐孙朱郭郑張劉陳楊趙吳孫鄭"

# Honorifics that precede a name, keyed by gender, and Chinese honorifics that follow a name.
HONORIFICS = {
    "female": "Frau Madame Miss Mlle Mme Mrs MRS Ms Señora Sra Srta".split(),
    "male": "Herr Monsieur Mr MR Señor Sir Sr".split(),
    "either": "Dr Prof".split(),
}
HAN_HONORIFICS = "先生 女士 小姐 博士 教授".split()

# Phrases after which even a single word is treated as a name.
INTRODUCTION_PHRASES = [
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "my name is",
    "меня зовут",
]

# Context cues that mark two or more adjacent capitalised words as a name.
PRE_NAME_CUES = [
    "author:",
    "dear",
    "name:",
    "regards,",
    "signed",
    "sincerely,",
    "written by",
]
POST_NAME_CUES = "asked dijo dit replied sagte said says told wrote".split()

# Ordinary words that often appear capitalised immediately before a name.
SENTENCE_STARTERS = (
    """after also an and as ask at because before but by call contact for from hello hi
    however if in later meanwhile meet now of on or since so tell thanks that the then this to today
    when where while with yesterday""".split()
)

# Particles that can appear between the parts of a name.
NAME_PARTICLES = "bin da de del della den der di dos du la le van von zu".split()

# Family name suffixes that indicate gender.
GENDERED_SUFFIXES = (
    "ev eva ov ova ová ska ski ев ева ин ина ов ова ская ский ας ης ος ου".split()
)

# Lower-case character classes, as (pattern, replacement characters) pairs. The first matching
# pattern applies. Vowels map to vowels so that generated names are pronounceable.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюяієї]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלסקרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमरलस"),
    (r"\p{IsHangul}", "가나다라마바사아자하"),
    (r"[\p{IsHiragana}\p{IsKatakana}]", "あかさたなはまやらわ"),
    (f"[{HAN_FAMILY_NAMES}]", HAN_FAMILY_NAMES),
    (r"\p{IsHan}", "安博晨春海华佳建静林敏明宁平青文晓新雨云"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
