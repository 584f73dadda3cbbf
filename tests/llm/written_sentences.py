"""Hand-written evaluation sentences that use none of the tagger's training templates. All people are fictional."""

import re

# Person names are annotated with square brackets.
SENTENCES = """
[Helen Braddock] chairs the parish council and keeps bees behind the old forge.
The invoice was approved by [Tobias Renner] on the last day of the quarter.
Could you forward the slides to [Nadia Okafor] before the meeting starts?
Our neighbour [George Pemberton] has lent us his ladder again.
[Ingrid Halvorsen] wrote the first draft while snowed in for a week.
I had lunch with [Rashid Malouf] and we talked about the new roof.
The prize for the best essay went to [Lucy Thornbury], aged eleven.
Witnesses say that [Marco Bellandi] left the building shortly after midnight.
Many thanks to [Yelena Sorokina] for spotting the mistake in table four.
When [David Ashworth] retired, nobody else knew how the boiler worked.
Hello [Sophie], your parcel is waiting at the front desk.
The lease names [Karen Whitlock] and [Paul Whitlock] as tenants.
[Oliver Nakamura], a nurse on the night shift, raised the alarm.
This patch was tested by [Dmitri Volkonski] on three different boards.
My cousin [Rebecca] is getting married in the spring.
Goalkeeper [Luis Arrieta] saved two penalties in the second half.
Please return the keys to [Fiona Maclaren] at reception.
[Amara Diallo] studied chemistry before she opened the bakery.
The will of [Henry Coldwell] leaves the farm to his niece.
A spokeswoman, [Julia Fenwick], declined to give any figures.
Kind wishes and see you soon, [Martin]
Translated from the original by [Agnes Lindqvist].
[Tom] asked whether the ferry still runs in winter.
Police are looking for [Stephen Harcourt], who was last seen at the harbour.
The recipe comes from my grandmother, [Rosa Quintero].
In the final, [Wei Lun] beat the defending champion in straight sets.
Nobody had told [Bertrand Achterberg] that the office was closed.
Attendees: [Priya Raman], [Ben Ostrowski], [Claire Dumont].
The portrait shows [Margaret Ellery] in her garden.
Yesterday [Samuel Adeyemi] moved into the flat above ours.
You can borrow the van if [Kevin] is not using it.
The complaint was filed on behalf of [Nina Castellano] last autumn.
[Wendell Oakes] has run the hardware shop for forty years.
Gestern hat [Petra Lindemann] den Vertrag unterschrieben.
Le dossier a été confié à [Nicolas Ferrand] la semaine dernière.
La carta iba dirigida a [Carmen Villalobos].
Second place: [Patrick Dunleavy], with a time of nine minutes.
It was [Emma Rudd] who found the leak, and [Rudd] who fixed it.
The train from Leeds to Manchester was cancelled because of flooding.
We stayed at the Harbour View Hotel, just off Castle Street.
Open the Control Panel and choose Network Settings.
The Northern Water Company has raised its prices again.
Applications close on Friday, and interviews begin in October.
She studied at Trinity College and later worked in New Zealand.
This library needs Python and runs on Linux or Windows.
Dear Members, the annual meeting has been postponed.
The Supreme Court will hear the case next year.
Read our Privacy Policy and Terms of Service before you sign up.
The festival takes place near Lake Geneva every summer.
Contact Sales for a quote on larger orders.
Create a directory named Backups on the second disk.
The Second World War ended long before the bridge was built.
Our offices in Buenos Aires and Hong Kong are closed today.
Getting Started With Sourdough At Home
He drives an old Land Rover and listens to the radio all day.
The exhibition moves to the National Gallery in March.
Happy Birthday from all of us at the Riverside Club!
Add the flour, then bake as you would a Victoria Sponge.
""".strip().splitlines()


def compute_precision_recall(tagger):
    """Return the word-level precision and recall of ``tagger`` on person names."""
    predicted, expected = set(), set()
    for sentence_index, annotated_text in enumerate(SENTENCES):
        text = re.sub(r"[][]", "", annotated_text)
        name_matches = enumerate(re.finditer(r"\[.*?]", annotated_text))
        expected_spans = [
            (match.start() - 2 * i, match.end() - 2 * i - 2)
            for i, match in name_matches
        ]
        predicted_spans = [
            (start, end)
            for kind, start, end in tagger.tag([text])[0]
            if kind == "person"
        ]
        for positions, spans in (
            (expected, expected_spans),
            (predicted, predicted_spans),
        ):
            positions.update(
                (sentence_index, word.start())
                for span in spans
                for word in re.compile(r"\w+").finditer(text, *span)
            )
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )
