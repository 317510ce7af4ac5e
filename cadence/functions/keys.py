"""Content-hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"


def session_second_key(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case hex MD5 of the session id in decimal followed by the start second.

    The start time is rendered as 'yyyy-MM-dd HH:mm:ss' in the session time zone
    (UTC in every job). Two plays of one session in the same second share the
    key; the key is null when either part is null.
    """
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    st = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(sid.cast("string"), F.date_format(st, SECOND_TEXT)))
