"""Common given names by script and gender, plus syllables and suffixes for generating surrogate surnames."""

from typing import NamedTuple


class Script(NamedTuple):
    """Name data for one writing system.

    Surrogate surnames preserve a suffix listed in ``endings``, since it can indicate gender.
    If none matches, the first suffix is used.
    """

    name: str
    letters: str
    syllables: list[str]
    endings: list[str]
    female: list[str]
    male: list[str]


HONORIFICS = "Mrs Mr Ms Miss Mx Dr Prof Herr Frau Mme Mlle Monsieur Madame Sra Srta Sr Señora Señor".split()

LATIN = Script(
    "Latin",
    letters="abcdefghijklmnopqrstuvwxyz",
    syllables="bar bel cal cor dal den far fen gal gor hal kel lan lor mal mer nor pel ran ros sal tor val wes".split(),
    endings="ton mann berg ford ski ska ová son sen ley ini ez er".split(),
    female="""Agnieszka Aisha Alice Amanda Amina Ana Anna Barbara Beatriz Camille Carmen Catherine Charlotte Chiara
        Claire Claudia Deborah Elena Elizabeth Emily Emma Fatima Francesca Gabriela Giulia Hannah Heike Helen Ingrid
        Isabel Jane Jennifer Jessica Julia Karen Katarzyna Laura Linda Lisa Lucía Margaret Maria María Marie Mary
        Monika Nancy Nathalie Olivia Patricia Petra Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Susan
        Ursula Valentina Yuki Zeynep""".split(),
    male="""Ahmed Alejandro Andreas Andrew Anthony Antonio Arjun Brian Carlos Charles Christopher Daniel David Diego
        Dieter Edward Francisco François George Giovanni Giuseppe Hans Henry Hiroshi Ibrahim Jacques James Javier
        John José Joseph Juan Jürgen Kevin Klaus Krzysztof Lars Louis Luis Manuel Marco Matthew Mehmet Michael
        Miguel Mohammed Nicolas Oliver Omar Pablo Paul Pedro Peter Philippe Pierre Piotr Rahul Richard Robert
        Stefan Steven Thomas William Wolfgang""".split(),
)

CYRILLIC = Script(
    "Cyrillic",
    letters="абвгдежзиклмнопрстуфхцчшэюя",
    syllables="бар бел вер вол гор дан жар зор кал кор лан лес мал мир нов пол рад сав тар яр".split(),
    endings="ов ская ский енко ова ева ина ев ин".split(),
    female="Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Оксана Ольга Светлана Татьяна".split(),
    male="Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей".split(),
)

GREEK = Script(
    "Greek",
    letters="αβγδεζηθικλμνξοπρτυφχψω",
    syllables="βαλ βερ γαλ δαρ δελ ζαφ καλ καρ κορ λαμ μαν μαρ νικ παν πετ ραλ ταρ φαν χαλ χαρ".split(),
    endings="άκης όπουλος οπούλου ίδης ίδου άκη ος ου ας ης α η".split(),
    female="Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ιωάννα Μαρία Σοφία".split(),
    male="Αθανάσιος Βασίλειος Γεώργιος Γιάννης Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος".split(),
)

SCRIPTS = (LATIN, CYRILLIC, GREEK)
GIVEN_NAMES = [name for script in SCRIPTS for name in script.female + script.male]
