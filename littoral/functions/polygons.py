"""Planar polygon clipping for the scene cover walk.

Polygons are lists of (x, y) vertices without the closing point. The uncovered
part of a search box is held as convex pieces; a footprint is split into convex
parts (itself when convex, else ear-clipped triangles) and each piece is
clipped against the half-planes of each part (Sutherland and Hodgman, 1974).
"""

from __future__ import annotations

Point = tuple[float, float]
Poly = list[Point]


def signed_area(poly: Poly) -> float:
    s = 0.0
    n = len(poly)
    for i in range(n):
        x1, y1 = poly[i]
        x2, y2 = poly[(i + 1) % n]
        s += x1 * y2 - x2 * y1
    return s / 2.0


def area(poly: Poly) -> float:
    return abs(signed_area(poly)) if len(poly) >= 3 else 0.0


def open_ring(points: list[Point]) -> Poly:
    """Drop the closing point and consecutive repeats; orient counter-clockwise."""
    out: Poly = []
    for p in points:
        if not out or p != out[-1]:
            out.append(p)
    if len(out) > 1 and out[0] == out[-1]:
        out.pop()
    if len(out) >= 3 and signed_area(out) < 0:
        out.reverse()
    return out


def _cross(o: Point, a: Point, b: Point) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def is_convex(poly: Poly) -> bool:
    n = len(poly)
    if n < 3:
        return False
    sign = 0
    for i in range(n):
        c = _cross(poly[i], poly[(i + 1) % n], poly[(i + 2) % n])
        if c != 0:
            s = 1 if c > 0 else -1
            if sign == 0:
                sign = s
            elif s != sign:
                return False
    return True


def _inside_triangle(p: Point, a: Point, b: Point, c: Point) -> bool:
    return _cross(a, b, p) >= 0 and _cross(b, c, p) >= 0 and _cross(c, a, p) >= 0


def convex_parts(poly: Poly) -> list[Poly]:
    """The polygon itself when convex, else triangles by ear clipping."""
    if len(poly) < 3:
        return []
    if is_convex(poly):
        return [poly]
    verts = list(poly)
    parts: list[Poly] = []
    while len(verts) > 3:
        n = len(verts)
        for i in range(n):
            a, b, c = verts[i - 1], verts[i], verts[(i + 1) % n]
            if _cross(a, b, c) <= 0:
                continue
            if any(_inside_triangle(p, a, b, c) for p in verts if p not in (a, b, c)):
                continue
            parts.append([a, b, c])
            del verts[i]
            break
        else:
            if abs(sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(verts, verts[1:] + verts[:1]))) > 1e-9:
                raise ValueError(f"footprint crosses itself and cannot be split: {poly}")
            return parts  # the rest lies on a line and has no area
    parts.append(verts)
    return parts


def ring_fault(poly: Poly) -> str | None:
    """Why a polygon cannot be used for clipping: 'no_area', 'crosses_itself' or None."""
    if len(poly) < 3:
        return "no_area"
    edges = list(zip(poly, poly[1:] + poly[:1]))
    for i, (a, b) in enumerate(edges):
        for c, d in edges[i + 2:]:
            if _cross(a, b, c) * _cross(a, b, d) < 0 and _cross(c, d, a) * _cross(c, d, b) < 0:
                return "crosses_itself"
    try:
        return None if area(poly) > 0 and convex_parts(poly) else "no_area"
    except ValueError:
        return "crosses_itself"


def clip_half_plane(poly: Poly, a: Point, b: Point, keep_left: bool = True) -> Poly:
    """Part of a convex polygon on the left (or right) of the directed line a->b."""
    out: Poly = []
    n = len(poly)
    if n == 0:
        return out

    def side(p: Point) -> float:
        c = _cross(a, b, p)
        return c if keep_left else -c

    for i in range(n):
        cur, nxt = poly[i], poly[(i + 1) % n]
        sc, sn = side(cur), side(nxt)
        if sc >= 0:
            out.append(cur)
        if (sc > 0 > sn) or (sc < 0 < sn):
            t = sc / (sc - sn)
            out.append((cur[0] + t * (nxt[0] - cur[0]), cur[1] + t * (nxt[1] - cur[1])))
    return out


def split_by_convex(piece: Poly, part: Poly) -> tuple[Poly, list[Poly]]:
    """(piece inside part, pieces of piece outside part); part is convex and CCW."""
    outside: list[Poly] = []
    current = piece
    n = len(part)
    for i in range(n):
        a, b = part[i], part[(i + 1) % n]
        out_piece = clip_half_plane(current, a, b, keep_left=False)
        if len(out_piece) >= 3:
            outside.append(out_piece)
        current = clip_half_plane(current, a, b, keep_left=True)
        if len(current) < 3:
            current = []
            break
    return current, outside


def cover_walk(box: Poly, footprints: list[Poly], rel_eps: float = 1e-9) -> tuple[list[int], bool]:
    """Indices of footprints selected in order, and whether the box ends covered.

    A footprint is selected when it overlaps, with positive area, the part of
    the box not covered by footprints selected before it; the walk stops as
    soon as nothing of the box is left.
    """
    eps = area(box) * rel_eps
    uncovered: list[Poly] = [box]
    chosen: list[int] = []
    for idx, fp in enumerate(footprints):
        if sum(area(p) for p in uncovered) <= eps:
            break
        parts = convex_parts(fp)
        overlap = 0.0
        remaining = uncovered
        for part in parts:
            nxt: list[Poly] = []
            for piece in remaining:
                inside, outside = split_by_convex(piece, part)
                overlap += area(inside)
                nxt.extend(p for p in outside if area(p) > 0)
            remaining = nxt
        if overlap > eps:
            chosen.append(idx)
            uncovered = remaining
    complete = sum(area(p) for p in uncovered) <= eps
    return chosen, complete
