"""Text fragments for the DuckDB statements that restate what each job
returns.  The jobs' tests run those statements over the same input tables and
compare them with the Spark results row for row.

Each fragment mirrors one column expression of ``talentlake.functions``.
"""

# White space as Python's str.strip() sees it, written for RE2.
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

PLAIN_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def plain_number(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{PLAIN_DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def derive_salary(*cols: str) -> str:
    tries = []
    for c in cols:
        tries.append(plain_number(c))
        tries.append(plain_number(f"replace({c}, ',', '')"))
    return "coalesce(" + ", ".join(tries) + ")"


def listing_time(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
        f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%SZ') END)"
    )


def event_time(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
        f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%SZ') END)"
    )


def year_month(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"


def split_list(x: str) -> str:
    return f"list_filter(list_transform(string_split_regex(lower({x}), '[,;/]'), lambda t: trim(t, ' ')), lambda t: t <> '')"


def tokenize_skills(x: str, stop_words: tuple[str, ...] = ()) -> str:
    words = f"list_filter(string_split_regex(lower({x}), '[,;/]|{WS}'), lambda t: t <> '')"
    if stop_words:
        stops = ", ".join(f"'{w}'" for w in stop_words)
        words = f"list_filter({words}, lambda t: NOT list_contains([{stops}], t))"
    cleaned = f"list_transform({words}, lambda t: regexp_replace(t, '[^a-z0-9+#.\\-]', '', 'g'))"
    return f"coalesce(list_filter({cleaned}, lambda t: length(t) >= 2), [])"


def remote_flag(x: str) -> str:
    return f"coalesce(lower({x}) IN ('true', '1', 'yes', 'y') OR contains(lower({x}), 'remote'), false)"


def strict_remote_flag(x: str) -> str:
    return f"coalesce(lower({x}) IN ('true', '1', 'yes', 'y'), false)"


def title_noise_allow(t: str, noise: tuple[str, ...], allow: tuple[str, ...]) -> str:
    def alt(terms):
        return "(" + "|".join(w.replace(" ", "\\ ") for w in terms) + ")"

    k = f"lower({strip(t)})"
    return (
        f"coalesce(length({k}) >= 3 AND NOT regexp_matches({k}, '{alt(noise)}') "
        f"AND regexp_matches({k}, '{alt(allow)}'), false)"
    )
