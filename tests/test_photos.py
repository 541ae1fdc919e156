"""Photo jobs against a plain-Python reading of PNG headers, plus synthetic images."""

import os
import struct
import zlib

import pandas as pd
import pytest

from toolcrib.operators import photos
from toolcrib.plans import photo_jobs as PJ
from toolcrib.schemas import PHOTOS
from tests.oracle import check_against_sql


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def make_png(w: int, h: int, orientation: int | None = None, alpha: bool = False) -> bytes:
    """A valid PNG: 1-bit grey, or 8-bit RGBA when ``alpha``; optional EXIF orientation."""
    if alpha:
        row = b"\x00" + b"\x10\x20\x30\x80" * w
        ihdr = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    else:
        row = b"\x00" + b"\x55" * ((w + 7) // 8)
        ihdr = struct.pack(">IIBBBBB", w, h, 1, 0, 0, 0, 0)
    out = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", ihdr)
    if orientation is not None:
        tiff = b"MM\x00\x2a\x00\x00\x00\x08\x00\x01" + struct.pack(">HHIHH", 0x0112, 3, 1, orientation, 0) + b"\x00" * 4
        out += _chunk(b"eXIf", tiff)
    return out + _chunk(b"IDAT", zlib.compress(row * h)) + _chunk(b"IEND", b"")


def png_facts(content: bytes):
    """(readable, width, height) after orientation, by reading the PNG in plain Python."""
    if content[:8] != b"\x89PNG\r\n\x1a\n":
        return False, None, None
    pos, idat, w = 8, b"", None
    orient, ihdr = 1, None
    try:
        while pos + 8 <= len(content):
            n, kind = struct.unpack(">I4s", content[pos:pos + 8])
            data = content[pos + 8:pos + 8 + n]
            if len(data) < n or zlib.crc32(kind + data) != struct.unpack(">I", content[pos + 8 + n:pos + 12 + n])[0]:
                return False, None, None
            if kind == b"IHDR":
                ihdr = struct.unpack(">IIBB", data[:10])
            elif kind == b"eXIf":
                big = data[:2] == b"MM"
                e = "><"[not big]
                ifd = struct.unpack(e + "I", data[4:8])[0]
                for i in range(struct.unpack(e + "H", data[ifd:ifd + 2])[0]):
                    tag, _, _, val = struct.unpack(e + "HHIH", data[ifd + 2 + 12 * i: ifd + 12 + 12 * i])
                    if tag == 0x0112:
                        orient = val
            elif kind == b"IDAT":
                idat += data
            elif kind == b"IEND":
                break
            pos += 12 + n
        w, h, depth, ctype = ihdr
        channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[ctype]
        if len(zlib.decompress(idat)) != h * (1 + (w * channels * depth + 7) // 8):
            return False, None, None
    except Exception:
        return False, None, None
    return (True, h, w) if orient in (6, 8) else (True, w, h)


def plan(w, h, side=1200, thumb=300):
    fw, fh = (w, h) if max(w, h) <= side else (side, int(h * (side / w))) if w >= h else (int(w * (side / h)), side)
    tw, th = (fw, fh) if fw <= thumb else (thumb, int(fh * (thumb / fw)))
    return fw, fh, tw, th


def test_scan_matches_sql(spark, sf01):
    check_against_sql(PJ.scan_photo_files(spark, sf01), sf01, PJ.SCAN_PHOTO_FILES_SQL, label="scan",
                      columns=["path", "tool_id", "length"])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_plan_matches_python_reading(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r.path: tuple(r)[1:] for r in PJ.plan_photo_renditions(spark, d).collect()}
    df = pd.read_parquet(os.path.join(d, "photos.parquet"))
    want = {}
    for path, content in zip(df.path, df.content):
        ext = path.rsplit(".", 1)[-1].lower() if "." in path else ""
        ok, w, h = png_facts(bytes(content))
        if ext in ("png", "jpg", "jpeg", "webp") and ok:
            want[path] = (w, h, *plan(w, h))
    assert got == want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_render_sizes_follow_the_plan(spark, request, folder):
    d = request.getfixturevalue(folder)
    planned = {r.path: r for r in PJ.plan_photo_renditions(spark, d).collect()}
    for r in PJ.render_photo_renditions(spark, d).collect():
        p = planned.get(r.path)
        if p is None or 0 in (p.full_width, p.full_height, p.thumb_width, p.thumb_height):
            assert not r.ok and r.full_width is None
        else:
            assert r.ok and (r.full_width, r.full_height, r.thumb_width, r.thumb_height) == tuple(p)[3:]


def test_worked_sizes_orientation_and_alpha(spark):
    cases = {"a.png": (4000, 3000, None), "b.png": (3000, 4000, None), "c.PNG": (1200, 800, None),
             "d.jpg": (200, 100, None), "e.png": (200, 2400, None), "f.png": (2191, 2191, None),
             "g.png": (562, 562, None), "h.png": (5000, 1, None), "i.png": (400, 100, 6), "j.png": (400, 100, 3)}
    rows = [(f"up/{k}", None, 0, bytearray(make_png(w, h, o, alpha=(k == "g.png")))) for k, (w, h, o) in cases.items()]
    # Made up for the test: a truncated PNG and bytes that are no image at all.
    rows.append(("up/k.png", None, 0, bytearray(make_png(300, 300)[:-30])))
    rows.append(("up/l.jpeg", None, 0, bytearray(b"\xff\xd8not really a jpeg")))
    uploads = spark.createDataFrame(rows, PHOTOS)
    got = {r.path.split("/")[-1]: (r.ok, r.full_width, r.full_height, r.thumb_width, r.thumb_height)
           for r in photos.render_renditions(uploads).collect()}
    assert got["a.png"] == (True, 1200, 900, 300, 225)
    assert got["b.png"] == (True, 900, 1200, 300, 400)
    assert got["c.PNG"] == (True, 1200, 800, 300, 200)
    assert got["d.jpg"] == (True, 200, 100, 200, 100)
    assert got["e.png"] == (True, 100, 1200, 100, 1200)
    assert got["f.png"] == (True, 1200, 1199, 300, 299)
    assert got["g.png"] == (True, 562, 562, 300, 299)
    assert got["h.png"][0] is False
    assert got["i.png"] == (True, 100, 400, 100, 400)
    assert got["j.png"] == (True, 400, 100, 300, 75)
    assert got["k.png"][0] is False and got["l.jpeg"][0] is False


def test_audit_never_fails(spark, sf01):
    rows = PJ.audit_stored_photos(spark, sf01).collect()
    df = pd.read_parquet(os.path.join(sf01, "tools.parquet"))
    assert len(rows) == len(df)
    for r in rows:
        assert r.full_status in ("missing", "corrupt", "ok")
        assert (r.full_width is not None) == (r.full_status == "ok")
    facts = {i: png_facts(bytes(b)) if b is not None and len(b) else None for i, b in zip(df.id, df.image_full)}
    for r in rows:
        f = facts[r.id]
        want = "missing" if f is None else "ok" if f[0] else "corrupt"
        assert r.full_status == want


def test_upload_folder_round_trip(spark, tmp_path):
    from toolcrib.sources.photos import scan_upload_folder, uploads
    (tmp_path / "batch").mkdir()
    (tmp_path / "batch" / "12.png").write_bytes(make_png(10, 20))
    (tmp_path / "batch" / "13.JPG").write_bytes(make_png(30, 5))
    (tmp_path / "batch" / "notes.txt").write_text("not a photo")
    (tmp_path / "batch" / "IMG_7.webp").write_bytes(b"")
    listing = uploads(scan_upload_folder(spark, str(tmp_path)))
    got = {r.path.rsplit("/", 1)[-1]: (r.tool_id, r.length) for r in listing.collect()}
    # Zero-byte files get no file split in Spark, so the empty upload is not listed.
    assert got == {"12.png": (12, len(make_png(10, 20))), "13.JPG": (13, len(make_png(30, 5)))}
    planned = {r.path.rsplit("/", 1)[-1]: (r.width, r.height) for r in photos.plan_renditions(listing).collect()}
    assert planned == {"12.png": (10, 20), "13.JPG": (30, 5)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ingest_stores_latest_renderable_upload(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r.id: tuple(r)[1:] for r in PJ.ingest_tool_photos(spark, d).collect()}
    df = pd.read_parquet(os.path.join(d, "photos.parquet"))
    ids = set(pd.read_parquet(os.path.join(d, "tools.parquet")).id.dropna().astype(int))
    best = {}
    for path, mtime, content in zip(df.path, df.modificationTime, df.content):
        name = path.rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[-1].lower() if "." in path else ""
        stem = name.rsplit(".", 1)[0] if "." in name else name
        if ext not in ("png", "jpg", "jpeg", "webp") or not (stem.isascii() and stem.isdigit()):
            continue
        ok, w, h = png_facts(bytes(content))
        if not ok or 0 in plan(w, h) or int(stem) not in ids:
            continue
        key = (pd.Timestamp(mtime), path)
        if int(stem) not in best or key > best[int(stem)][0]:
            best[int(stem)] = (key, (path, *plan(w, h)))
    assert got == {k: v[1] for k, v in best.items()}


def test_functions_in_a_second_session(spark, sf01):
    photo_jobs_rows = PJ.plan_photo_renditions(spark, sf01).count()
    assert PJ.plan_photo_renditions(spark.newSession(), sf01).count() == photo_jobs_rows


def test_jpeg_that_is_cut_off_is_corrupt(spark):
    upload = [("up/1.png", None, 0, bytearray(make_png(900, 700, alpha=True)))]
    jpeg = photos.render_renditions(spark.createDataFrame(upload, PHOTOS)).first().image_full
    rows = [(1, jpeg, jpeg[:len(jpeg) // 2]), (2, jpeg[:-200], None)]
    got = photos.audit_photos(spark.createDataFrame(rows, "id long, image_full binary, image_thumb binary")).collect()
    assert {r.id: (r.full_status, r.thumb_status) for r in got} == {1: ("ok", "corrupt"), 2: ("corrupt", "missing")}
