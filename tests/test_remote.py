"""The FTP listing and copy paths, driven by a stand-in client built from a
remote_files-shaped table (no servers are contacted)."""

import os

from cairn.operators import transfer as X
from cairn.sources import remote


def make_client(files):
    """A made-up FTP client for the test, serving ``files``: {(host, path): bytes or None for a dir}."""

    class Client:
        def __init__(self, host):
            self.host = host

        def mlsd(self, folder, facts=None):
            for (h, p), data in files.items():
                if h == self.host and p.rsplit("/", 1)[0] == folder:
                    yield p.rsplit("/", 1)[1], {"type": "dir" if data is None else "file",
                                                "size": str(len(data or b"")), "modify": "20260301120000"}

        def retrbinary(self, cmd, callback, blocksize):
            data = files.get((self.host, cmd[5:]))
            if data is None:
                raise OSError("550 not found")
            for i in range(0, len(data), 2):
                callback(data[i:i + 2])

        def quit(self):
            pass

    return Client


def test_ftp_listing_and_copy(spark, tmp_path):
    files = {("h", "/a/x.bin"): b"hello", ("h", "/a/sub"): None, ("h", "/a/e.txt"): b"", ("g", "/b/y.bin"): b"zz"}
    requests = spark.createDataFrame([(1, "ftp://H/a/", "file:///out"), (2, "ftp://g/b/*.bin", "file:///o2/")],
                                     "request_id long, source_uri string, dest_uri string")
    listing = remote.list_remote(requests, connect=make_client(files))
    got = sorted((r.server, r.path, r.is_dir, r.size_bytes) for r in listing.collect())
    assert got == [("g", "/b/y.bin", False, 2), ("h", "/a/e.txt", False, 0), ("h", "/a/sub", True, 0),
                   ("h", "/a/x.bin", False, 5)]
    manifest = X.transfer_manifest(X.file_listing(requests, listing), requests)
    results = {r.source_path: r for r in remote.ftp_copy(X.copy_plan(manifest), str(tmp_path),
                                                          connect=make_client(files)).collect()}
    assert {k: r.status for k, r in results.items()} == {"/a/x.bin": "copied", "/a/e.txt": "copied",
                                                          "/b/y.bin": "copied"}
    assert (tmp_path / "out" / "x.bin").read_bytes() == b"hello"
    assert (tmp_path / "o2" / "y.bin").read_bytes() == b"zz"
    assert not [n for _, _, fs in os.walk(tmp_path) for n in fs if n.endswith(".part")]


def test_list_storage_includes_dirs_and_empty_files(spark, tmp_path):
    (tmp_path / "d" / "sub").mkdir(parents=True)
    (tmp_path / "d" / "a.bin").write_bytes(b"12345")
    (tmp_path / "d" / "b.txt").write_bytes(b"")
    dirs = spark.createDataFrame([(str(tmp_path / "d"),), (str(tmp_path / "missing"),)], "dir string")
    got = sorted((r.path.rsplit("/", 1)[1], r.size_bytes, r.is_dir) for r in remote.list_storage(dirs).collect())
    assert got == [("a.bin", 5, False), ("b.txt", 0, False), ("sub", 0, True)]


def test_listing_from_a_server_without_mlsd(spark):
    class OldServer:
        """A made-up FTP client whose server knows only plain listings."""

        def __init__(self, host):
            pass

        def mlsd(self, folder, facts=None):
            raise OSError("500 unknown command")

        def retrlines(self, command, callback):
            assert command == "LIST /a"
            for line in ["total 2", "-rw-r--r-- 1 ftp ftp 5 Mar  1 12:00 x y.bin", "drwxr-xr-x 2 ftp ftp 4096 Mar  1  2025 sub"]:
                callback(line)

        def sendcmd(self, command):
            assert command == "MDTM /a/x y.bin"
            return "213 20260301120000"

        def quit(self):
            pass

    requests = spark.createDataFrame([("ftp://h/a/",)], "source_uri string")
    got = sorted(tuple(r) for r in remote.list_remote(requests, connect=OldServer).collect())
    assert got == [("h", "/a/sub", True, 4096, 0), ("h", "/a/x y.bin", False, 5, 1772366400000)]
