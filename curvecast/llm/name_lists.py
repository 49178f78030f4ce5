"""Small built-in word lists for recognising person names when the corpus provides no other information."""

# Common given names by script and gender, excluding names that are also common words.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Aaliyah Aisha Alice Amelia Ana Ann Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma "
        "Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Keisha Laura Linda Lucía Maria María "
        "Marie Mary Mei Monika Ngozi Olga Olivia Patricia Priya Sakura Sarah Sofia Sophie Susan"
    ),
    ("latin", "male"): (
        "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Henry Hiroshi Ivan "
        "Jacques Jamal James Javier John José Joseph Juan Klaus Kwame Louis Lukas Manuel Matthew Michael Mohammed "
        "Omar Paul Peter Pierre Rahul Richard Robert Stefan Thomas Tyrone William"
    ),
    (
        "latin",
        "either",
    ): "Alex Casey Dominique Jamie Jing Kim Minh Noa Riley Sasha Wei Yuki",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    ("cyrillic", "either"): "Валя Женя Саша Шура",
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
}

# The most common surnames in several large countries.
FAMILY_NAMES = (
    "Chen Dubois Garcia García González Hernández Johnson Jones Khan Kowalski Kumar Liu Müller Nguyen Patel Rodríguez "
    "Rossi Sato Schmidt Silva Singh Smith Suzuki Wang Williams Yılmaz Zhang Иванов Иванова Смирнов Смирнова"
)

# Honorifics in English, German, French and Spanish, by gender.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Madame Sra Srta Señora",
    "male": "Mr Herr Herrn Monsieur Sr Señor",
    "either": "Dr Prof Mx",
}

# Self-introduction phrases in the same languages, plus Russian.
INTRODUCTIONS = (
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
)

# Particles that can appear within a name.
PARTICLES = "al bin bint da das de del della den der di do dos du el ibn la las le los ten ter van von zu"

# Words that are often capitalised next to a name but are not part of it.
NAME_STOPWORDS = (
    "about after also am and are as ask at attn because before best both but by call cc cher chère contact dear "
    "did email estimada estimado for from had hallo has hello here hi hola however if in is it liebe lieber meet my "
    "not now of on or our please regards said see signed since sincerely tell thanks that the then there this to "
    "today tomorrow und was when where while who why with yesterday"
)
