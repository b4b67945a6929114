"""A small labelled URL table for the URL classifier.

The urls are built from everyday vocabulary: topics of gambling, fake medicine,
adult content, piracy, scams and advertising are unwanted, all others wanted.
Both classes share the words around a topic, the hosts and the paths, so only
the topic tells them apart.
"""

_UNWANTED = (
    "casino poker roulette blackjack jackpot lottery betting gambling slots bingo "
    "viagra cialis pills steroids xanax painkillers "
    "porn xxx sex nude erotic escort webcam-girls adult-chat "
    "warez torrent keygen crack serials cracked-games "
    "payday-loan easy-cash get-rich forex-profit replica-watches fake-passport prize-winner "
    "popup-ads adserver click-tracker spam-mail"
).split()
_WANTED = (
    "garden library museum weather news science cooking lecture history river bird theatre university health "
    "transport recipe physics language travel book music wood astronomy parliament housing farm cycling software "
    "photo chess children film teacher school hospital village mountain bridge station market kitchen painting "
    "winter summer morning street church island forest bakery tailor carpenter engineer doctor lawyer orchestra "
    "football tennis swimming sailing railway airport harbour castle garage furniture clothing shoes coffee tea "
    "bread cheese wine fruit vegetable flower animal horse dog cat sheep fish insect tree grass stone metal glass "
    "paper pencil letter number colour shape sound light water fire earth air thunder lightning rainbow "
    "mathematics chemistry biology geography economy politics justice religion philosophy education research "
    "nation tradition information education communication relation interest another together weather leather"
).split()
_AROUND = ("{}", "my-{}", "{}-online", "best-{}", "{}-world", "the{}", "{}club", "old-{}", "{}-shop", "{}24", "new{}s", "{}-city")
_HOSTS = ("{}.example.org", "www.{}.example.net", "blog.{}.example.org", "m.{}.example.com", "{}.example.net")
_PATHS = ("/en/12", "/de/4711.html", "/fr/303/", "/es/87", "/")

#: Every topic among eight of the words around it.
URL_EXAMPLES = [
    (f"https://{_HOSTS[(i + k) % 5].format(_AROUND[(i + 5 * k) % 12].format(topic))}{_PATHS[(i + 2 * k) % 5]}", blocked)
    for blocked, topics in ((1, _UNWANTED), (0, _WANTED)) for i, topic in enumerate(topics) for k in range(8)]
