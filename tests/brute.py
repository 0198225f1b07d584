"""Plain-Python versions of the link rules and graph walks, for comparisons."""

from collections import Counter, deque

from linkscope.functions.markup import scan_documents


def project_links(url, hrefs):
    cuts = []
    for h in hrefs:
        if h is None or h == "":
            continue
        cut = h
        for i, ch in enumerate(h):
            if ch in "?#":
                cut = h[:i]
                break
        cuts.append(cut)
    valid = [c for c in cuts if c.startswith("http") or c.startswith("/")]
    distinct = list(dict.fromkeys(valid))
    out = [(url + c.rstrip("/")) if c.startswith("/") else c.rstrip("/") for c in distinct]
    return sorted(out)


def standard_links(url, hrefs):
    scheme, sep, rest = url.partition("://")
    host = rest.split("/")[0].split("?")[0].split("#")[0] if sep else ""
    origin = f"{scheme}://{host}" if sep else ""
    out = set()
    for h in hrefs:
        if not h:
            continue
        cut = h.split("?")[0].split("#")[0]
        if not (cut.startswith("http") or cut.startswith("/")):
            continue
        if cut.startswith("//"):
            cut = f"{scheme if sep else ''}:{cut}"
        elif cut.startswith("/"):
            cut = origin + cut
        out.add(cut.rstrip("/"))
    return sorted(out)


def page_links(pages, rule=project_links):
    """pages: dict url -> html."""
    urls = list(pages)
    hrefs, _ = scan_documents([pages[u] for u in urls])
    return {u: rule(u, h) for u, h in zip(urls, hrefs)}


def features(pages):
    urls = list(pages)
    hrefs, images = scan_documents([pages[u] for u in urls])
    out = {}
    for u, h, i in zip(urls, hrefs, images):
        html = pages[u]
        links = project_links(u, h)
        out[u] = (html, links, len(html), i, len(links), len(u), html.count(" ") + 1)
    return out


def latest(fetch_rows):
    """fetch_rows: iterable of dicts; returns url -> winning row."""
    best = {}
    for r in fetch_rows:
        key = (r["fetched_at"], r["fetch_id"])
        if r["url"] not in best or key > (best[r["url"]]["fetched_at"], best[r["url"]]["fetch_id"]):
            best[r["url"]] = r
    return best


def crawl(runs, ok_links):
    """runs: {run_id: (seeds, depth)}; ok_links: url -> links for ok urls.

    Returns ({run_id: {url: level}} for ok pages, {run_id: Counter}, attempts).
    """
    pages, counts, attempts = {}, {}, {}
    for run_id, (seeds, depth) in runs.items():
        visited, level_urls, got, tries = set(), list(dict.fromkeys(seeds)), {}, {}
        for level in range(depth):
            if not level_urls:
                break
            nxt = []
            for u in level_urls:
                visited.add(u)
                tries[u] = level
            for u in level_urls:
                if u in ok_links:
                    got[u] = level
                    for t in ok_links[u]:
                        if t not in visited and t not in nxt:
                            nxt.append(t)
            level_urls = nxt
        pages[run_id] = got
        counts[run_id] = Counter(t for u in got for t in ok_links[u])
        attempts[run_id] = tries
    return pages, counts, attempts


def bfs_hops(seeds, adjacency):
    dist = {s: 0 for s in seeds}
    q = deque(dist)
    while q:
        u = q.popleft()
        for t in adjacency.get(u, []):
            if t not in dist:
                dist[t] = dist[u] + 1
                q.append(t)
    return dist


def pagerank(adjacency, extra_nodes=(), rounds=20, d=0.85):
    nodes = set(adjacency) | {t for ls in adjacency.values() for t in ls} | set(extra_nodes)
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(r[v] for v in nodes if not adjacency.get(v))
        inc = {v: 0.0 for v in nodes}
        for u, ls in adjacency.items():
            for t in ls:
                inc[t] += r[u] / len(ls)
        r = {v: (1 - d) / n + d * (inc[v] + dangling / n) for v in nodes}
    return r


def components(adjacency, extra_nodes=()):
    nodes = set(adjacency) | {t for ls in adjacency.values() for t in ls} | set(extra_nodes)
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, ls in adjacency.items():
        for t in ls:
            a, b = find(u), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}
