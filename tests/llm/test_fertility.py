"""Tokenizer fertility: ordinary text of many languages fits, garbled text doesn't, counts match plain Python."""

from __future__ import annotations

import base64
import random
import re

import pytest

from settlewatch.llm import jobs
from settlewatch.llm.fertility import fertility_rules

SCHEMA = "doc_id long, text string, lang string, id string, language string"
PASSAGES = {
    "en": "My grandmother kept bees behind the house, and every summer she gave a jar of honey to each of the neighbours. When it rained for days, she told us stories about the war and about the ship that had brought her sister to America. We still have the letters in a wooden box.",
    "de": "Meine Großmutter hielt Bienen hinter dem Haus und schenkte jeden Sommer allen Nachbarn ein Glas Honig. Wenn es tagelang regnete, erzählte sie uns Geschichten vom Krieg und von dem Schiff, das ihre Schwester nach Amerika gebracht hatte.",
    "fr": "Ma grand-mère élevait des abeilles derrière la maison et chaque été elle donnait un pot de miel à tous les voisins. Quand il pleuvait pendant des jours, elle nous racontait des histoires de la guerre et du bateau qui avait emmené sa sœur en Amérique.",
    "es": "Mi abuela tenía abejas detrás de la casa y cada verano regalaba un tarro de miel a todos los vecinos. Cuando llovía durante días, nos contaba historias de la guerra y del barco que había llevado a su hermana a América.",
    "pl": "Moja babcia trzymała pszczoły za domem i każdego lata dawała wszystkim sąsiadom słoik miodu. Kiedy padało przez wiele dni, opowiadała nam historie o wojnie i o statku, który zawiózł jej siostrę do Ameryki.",
    "tr": "Büyükannem evin arkasında arı besler ve her yaz bütün komşulara bir kavanoz bal verirdi. Günlerce yağmur yağdığında bize savaşı ve kız kardeşini Amerika'ya götüren gemiyi anlatırdı. Mektuplar hâlâ tahta bir kutuda duruyor.",
    "vi": "Bà tôi nuôi ong phía sau nhà và mỗi mùa hè bà tặng mỗi người hàng xóm một lọ mật ong. Khi trời mưa nhiều ngày, bà kể cho chúng tôi nghe chuyện chiến tranh và con tàu đã đưa em gái bà sang Mỹ.",
    "ru": "Моя бабушка держала пчёл за домом и каждое лето дарила всем соседям банку мёда. Когда целыми днями шёл дождь, она рассказывала нам о войне и о корабле, который увёз её сестру в Америку.",
    "el": "Η γιαγιά μου είχε μέλισσες πίσω από το σπίτι και κάθε καλοκαίρι χάριζε ένα βάζο μέλι σε όλους τους γείτονες. Όταν έβρεχε για μέρες, μας έλεγε ιστορίες για τον πόλεμο και για το πλοίο που πήγε την αδελφή της στην Αμερική.",
    "ar": "كانت جدتي تربي النحل خلف البيت، وكانت تهدي كل صيف جرة من العسل إلى جميع الجيران. وعندما كان المطر يهطل أياما طويلة، كانت تحكي لنا قصصا عن الحرب وعن السفينة التي حملت أختها إلى أمريكا.",
    "hi": "मेरी दादी घर के पीछे मधुमक्खियाँ पालती थीं और हर गर्मी में सभी पड़ोसियों को शहद का एक डिब्बा देती थीं। जब कई दिनों तक बारिश होती थी, तो वे हमें युद्ध की कहानियाँ सुनाती थीं।",
    "zh": "我的祖母在屋后养蜜蜂，每年夏天都送给每位邻居一罐蜂蜜。连续下雨的时候，她给我们讲战争的故事，还有那艘把她妹妹带到美国的船。那些信现在还放在一个木盒子里，谁也没有再打开过。",
    "ja": "祖母は家の裏で蜂を飼い、毎年夏になると近所の人みんなに蜂蜜を一瓶ずつ配っていました。雨が何日も続くと、戦争の話や、妹をアメリカへ運んだ船の話をしてくれました。",
    "ko": "할머니는 집 뒤에서 벌을 키우셨고 여름마다 모든 이웃에게 꿀 한 병씩을 나누어 주셨습니다. 며칠씩 비가 오면 전쟁 이야기와 여동생을 미국으로 데려간 배 이야기를 들려주셨습니다.",
}
ODD = [None, "", " \n", "a", "é\u0000 🙂\tx", "x" * 30_000, "w " * 4000]


@pytest.fixture(scope="module")
def vocabularies():
    return jobs.read_vocabulary(), jobs.read_vocabulary(default="byte_bpe_multi_50k.tiktoken")


def rules(spark, vocabularies, rows):
    frame = spark.createDataFrame([(i, t, lang, "extra", "extra") for i, (t, lang) in enumerate(rows)], SCHEMA)
    return fertility_rules(frame, *vocabularies, language_column="lang").orderBy("doc_id").collect()


def garbled(text: str, lang: str):
    """Versions of ``text`` that are corrupted on purpose, for this test."""
    yield "encoded", base64.b64encode(text.encode()).decode()
    if lang not in ("en", "de", "es"):  # these have too few accents to tell
        yield "decoded wrongly", text.encode().decode("latin-1")
    if lang in ("ar", "el", "ko", "pl", "ru", "tr", "vi"):
        letters = random.Random(3).sample(text.replace(" ", ""), len(text.replace(" ", "")))
        yield "letters in random order", re.sub("(.{6})", r"\1 ", "".join(letters))


@pytest.mark.parametrize("known", [True, False])
def test_ordinary_text_of_many_languages_fits(spark, vocabularies, known):
    rows = rules(spark, vocabularies, [(t, lang if known else None) for lang, t in PASSAGES.items()])
    assert [(lang, r.chars_per_piece) for lang, r in zip(PASSAGES, rows, strict=True) if not r.fits] == []


def test_garbled_text_does_not_fit(spark, vocabularies):
    cases = [(lang, how, bad) for lang, t in PASSAGES.items() for how, bad in garbled(t, lang)]
    rows = rules(spark, vocabularies, [(bad, lang) for lang, _, bad in cases])
    assert [(*c[:2], r.chars_per_piece, r.byte_share) for c, r in zip(cases, rows, strict=True) if r.fits] == []


def test_counts_equal_plain_python_on_odd_texts(spark, vocabularies):
    texts = [*ODD, "a b c d e f g h\n# a b c d e f g h\na b c d e f g h $", "x y\n\nx y\n"]
    rows = rules(spark, vocabularies, [(t, None) for t in [*texts, texts[-1]]])
    assert len(rows) == len(texts) + 1
    for text, row in zip(texts, rows, strict=False):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [s for s in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == expected
    assert rules(spark, vocabularies, [("x", None)])[0].fits


def test_empty_table(spark, vocabularies):
    assert fertility_rules(spark.createDataFrame([], SCHEMA), *vocabularies).collect() == []
