"""Sequential reference model of the address-space jobs (plain Python, small inputs)."""

from __future__ import annotations

import json
import re
import sys
from collections import defaultdict

HAS_SUBTYPE, HAS_PROPERTY, HAS_TYPE_DEFINITION = "i=45", "i=46", "i=40"


class Model:
    def __init__(self, refs: list[dict], nodes: list[dict]):
        self.refs = refs
        self.nodes = {n["nodeid"]: n for n in nodes}
        self.by_source = defaultdict(list)
        for r in refs:
            self.by_source[r["source"]].append(r)
        for lst in self.by_source.values():
            lst.sort(key=lambda r: r["ordinal"])

    def subtypes(self, root):
        seen, stack = {root}, [root]
        while stack:
            x = stack.pop()
            for r in self.by_source[x]:
                if r["reftype"] == HAS_SUBTYPE and r["target"] not in seen:
                    seen.add(r["target"])
                    stack.append(r["target"])
        return seen

    def type_def_reftypes(self):
        return {t for t in self.subtypes(HAS_TYPE_DEFINITION) if re.fullmatch(r"i=[0-9]+", t)}

    def followed(self, r, td):
        return r["reftype"] != HAS_PROPERTY and r["reftype"] not in td

    def node_type(self, node, any_td):
        cands = [r for r in self.by_source[node] if r["reftype"] in any_td]
        return min(cands, key=lambda r: r["ordinal"])["target"] if cands else None

    def dfs(self, roots=("i=86", "i=85"), skip=()):
        td = self.type_def_reftypes()
        any_td = self.subtypes(HAS_TYPE_DEFINITION)
        ids, parent = {}, {}
        sys.setrecursionlimit(100000)

        def visit(n, p):
            if n in ids:
                return
            if skip and self.node_type(n, any_td) in skip:
                return
            ids[n] = len(ids) + 1
            parent[n] = p
            for r in self.by_source[n]:
                if self.followed(r, td):
                    visit(r["target"], ids[n])

        for root in roots:
            visit(root, None)
        return ids, parent

    def edges(self, ids):
        td = self.type_def_reftypes()
        out = []
        for r in self.refs:
            if self.followed(r, td) and r["source"] in ids and r["target"] in ids:
                out.append((ids[r["source"]], ids[r["target"]], ids.get(r["reftype"])))
        return out

    @staticmethod
    def reach(edges):
        adj = defaultdict(set)
        for a, b, _ in edges:
            adj[a].add(b)
        out = {}
        for a in list(adj):
            seen, stack = set(), list(adj[a])
            while stack:
                x = stack.pop()
                if x not in seen:
                    seen.add(x)
                    stack.extend(adj[x])
            out[a] = seen
        return out

    @staticmethod
    def top(edges):
        counts = defaultdict(int)
        for _, _, r in edges:
            if r is not None:
                counts[r] += 1
        if not counts:
            return None
        return min(counts.items(), key=lambda kv: (-kv[1], kv[0]))

    def closure(self, edges):
        top = self.top(edges)
        out = list(edges)
        if top is None:
            return out
        direct = {(a, b) for a, b, _ in edges}
        for a, targets in self.reach(edges).items():
            for c in targets:
                if (a, c) not in direct:
                    out.append((a, c, top[0]))
        return out

    def properties(self, ids):
        out = {}
        for n in ids:
            props = {}
            for r in self.by_source[n]:
                if r["reftype"] == HAS_PROPERTY and r["target"] in self.nodes:
                    node = self.nodes[r["target"]]
                    name = node["browsename"].split(":", 1)[1] if ":" in node["browsename"] else node["browsename"]
                    try:
                        value = json.loads(node["value"]) if node["value"] is not None else None
                    except ValueError:
                        value = None
                    props[name] = {"nodeid": r["target"], "value": value}
            out[n] = props or None
        return out
