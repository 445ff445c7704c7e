"""Ordinary identifiers of many kinds, as samples of long tokens that are no secrets.

Names come from Python's standard library and from Spark's functions, which
hold the usual ways to join words.  Paths, file names, times and ruled lines
are made by rule.
"""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import email.message
import errno
import html.entities
import http
import logging.handlers
import mimetypes
import os
import random
import signal
import socket
import ssl
import sys
import tarfile
import unittest
import urllib.request
import xml.dom.minidom
import zipfile

from pyspark import sql
from pyspark.sql import functions, types

_NAMED = (
    argparse, ast, dt, email.message.Message, errno, functions, http.HTTPStatus, logging.handlers, os, random.Random, signal, socket, sql, sql.DataFrame,
    ssl, sys, tarfile, types, unittest.TestCase, urllib.request, urllib.request.Request, xml.dom.minidom, xml.dom.minidom.Document, zipfile,
)
_FOLDERS = "bin data docs etc home include lib local opt packages python3 release share site-packages src static test usr v2 var www".split(" ")
_ENDINGS = ("", "", "_v1", "-2", "_test", "3", "-0-1", "_utf-8", "64", "-final")


def ordinary_identifiers(made: int = 3000) -> list[str]:
    """Names as they are, and ``made`` paths, file names and times each, and ruled lines; the same ones at every call."""
    names = sorted({name for named in _NAMED for name in dir(named)} | set(sys.stdlib_module_names))
    names += sorted({*mimetypes.types_map.values(), *(name.rstrip(";") for name in html.entities.html5)})
    dice, words = random.Random(13), [name for name in names if len(name) > 2]
    paths = ["/".join(["", *dice.choices(_FOLDERS, k=dice.randint(1, 4)), dice.choice(words)]) for _ in range(made)]
    files = [dice.choice("-_").join(dice.choices(words, k=2)) + dice.choice(_ENDINGS) for _ in range(made)]
    times = []
    for number in range(made):
        time = dt.datetime(2000, 1, 1) + dt.timedelta(seconds=dice.randrange(10**9))
        form = ("%Y%m%dT%H%M%SZ", "%Y-%m-%dT%H-%M-%S", "%Y-%m-%d_%H%M%S", "%Y/%m/%d/part-%H%M", "%d-%b-%Y-%H%M%S")[number % 5]
        times.append(time.strftime(form))
    lines = [mark * length + dice.choice(words) + mark * length for mark in "=-_+/" for length in range(5, 45)]
    return names + paths + files + times + lines
