"""Words in web addresses that speak against a page.

A strict term is enough to reject an address; soft terms are harmless alone and
count only when several different ones meet.
"""

from __future__ import annotations

STRICT_TERMS = (
    # adult
    "adult", "camgirl", "camgirls", "escort", "escorts", "hentai", "milf", "nsfw", "porn", "porno", "xxx",
    # gambling
    "blackjack", "casino", "casinos", "roulette", "slotmachine", "sportsbook",
    # medicines sold by spam
    "cialis", "levitra", "tramadol", "viagra", "xanax",
    # copied software and films
    "keygen", "warez",
)

SOFT_TERMS = (
    "ad", "ads", "adserver", "banner", "click", "clicks", "popup", "redirect", "track", "tracker", "tracking",
    "bet", "bets", "betting", "bingo", "jackpot", "lottery", "poker", "slots", "win", "winner",
    "cam", "cams", "dating", "erotic", "girls", "hot", "nude", "sex", "sexy", "singles", "webcam",
    "diet", "drugs", "pharmacy", "pill", "pills", "prescription",
    "bonus", "buy", "cash", "cheap", "coupon", "deal", "deals", "discount", "free", "loan", "loans", "money", "replica",
    "backlink", "backlinks", "farm", "link", "links", "seo", "spam", "traffic",
    "crack", "cracked", "download", "stream", "torrent", "torrents",
)
