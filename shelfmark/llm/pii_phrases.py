"""Word lists for generating synthetic person mentions and hard negatives as training data.

The tagger never uses these as lookup tables. It learns and combines weights for words, affixes and contexts.
"""

# Common given names and surnames from several languages.
GIVEN_NAMES = """
    adam ahmed alex ali alice amy ana andrea andrew angela anna anne antonio barbara ben brian carlos carmen carol
    charles chris claire claudia daniel david diana diego elena elizabeth emily emma eric eva fatima francesco frank
    george hannah hans helen henry ian isabel ivan jack james jan jane javier jean jennifer jessica joe john jorge
    josé joseph juan julia julie karen karl kate kevin klaus laura linda lisa louis lucas lucy luis marco margaret
    maria marie mark marta martin mary matthew max michael michelle miguel mike mohammed monika nancy nicolas nina
    oliver olga omar pablo patrick paul pedro peter petra philip pierre priya rachel raj rebecca richard robert rosa
    ryan sam sandra sara sarah simon sofia sophie stefan stephen steve susan thomas tim tom victor wei william yuki
    """.split()
SURNAMES = """
    adams anderson bauer becker brown chen clark davis dubois evans fernández fischer garcia gonzález harris ivanov
    jackson johnson jones khan kim kowalski kumar lee lewis li lópez martínez meyer miller moore müller murphy nguyen
    patel pérez roberts robinson rodríguez rossi sánchez sato schmidt schneider silva singh smith tanaka taylor
    thompson wagner walker wang weber williams wilson wu zhang
    """.split()
SURNAME_ENDINGS = "berg ez ini mann ov ova sen ski son stein".split()

# Context phrases that precede or follow a person's name.
PERSON_LEFT_CONTEXTS = """
    according to, and, ask, asked, brother, by, call, called, colleague, daughter, for, friend, from, hello, hey, hi,
    husband, i am, interview with, manager, married, meet, met, photo by, posted by, reviewed by, said, says, sister,
    son, talk to, tell, thank, thanks, thanks to, to, told, wife, with, written by, hallo, von, bonjour, avec, hola
    """.split(",")
PERSON_RIGHT_CONTEXTS = """
    agreed answered argued asked believes called died explained grew joined knows likes lived lives married met
    moved replied said says sent smiled studied thinks told wants was won worked works writes wrote sagte wohnt dijo
    """.split()
CLOSINGS = "best cheers love thanks yours".split()

# Context phrases for places, products and organisations, plus common first and last words of their names.
NON_PERSON_LEFT_CONTEXTS = """
    a, about, across, at, born in, city of, flew to, for, from, in, install, into, lives in, moved to, near, of, on,
    our, run, the, to, use, using, via, visit, visited, with, works at, file named, folder named, function named,
    tool called, town called
    """.split(",")
NON_PERSON_RIGHT_CONTEXTS = "and contains has is lies offers office provides runs server supports uses version was will".split()
ENTITY_PREFIX_WORDS = """
    american big central creative east european first free general global good grand great happy high international
    lake los mount national new north old open privacy public quick read red royal saint san south united west world
    """.split()
ENTITY_SUFFIX_WORDS = """
    act agency airport association avenue bank bay bridge center church city club college committee commons company
    council county cup day department edition foundation group guide hospital hotel house institute island library
    license market more museum news office park policy press report river road school service settings square
    started states station street studio system team times union university valley
    """.split()
# Capitalised words that can follow a greeting or cue word but are not person names.
ROLES = """
    admin all client colleagues customer customers details editor everyone form friends guest information list member
    reader sales sir staff subscriber support team there unknown visitor world monday tuesday wednesday thursday
    friday saturday sunday january february march july september october november december english french german
    """.split()
OPENERS = """
    after also although because before finally however later meanwhile next now please so then today when
    """.split()
