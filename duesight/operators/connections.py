"""Whether and when each loan's customer was reached.

The first two measures require an attempt log with response flags on its chat rows. Jobs that aggregate
responses separately use ``NO_RESPONSE_DEFAULTS`` instead, then apply ``with_response_connections``.
"""

from pyspark.sql import DataFrame

from duesight.functions.dates import day_of
from duesight.functions.values import flag, literal
from duesight.operators.attempts import BLAST, CHAT, VOICE, channel_name
from duesight.operators.relational import Measure, with_columns

_REACHED = flag("connected OR responded")

CONNECTION_FLAGS = Measure(
    aggregates={
        "attempted": "max(1)",
        "any_connected": f"max({_REACHED})",
        "voice_connected": f"max({flag(f'{VOICE.rows} AND connected')})",
        "blast_connected": f"max({flag(f'{BLAST.rows} AND connected')})",
        "chat_connected": f"max(if({CHAT.rows}, {_REACHED}, NULL))",
    }
)

# A message response counts as a connection on the response date, which may fall after the period.
_REACHED_ON = (
    f"greatest(if(connected, attempt_date, NULL), {day_of('latest_response_time')})"
)

# Bit-pack the date and channel so that max() picks the latest date, then the lowest channel number.
LAST_CONNECTION = Measure(
    rows=f"{_REACHED_ON} IS NOT NULL",
    aggregates={
        "connection": f"max(shiftleft(unix_date({_REACHED_ON}), 2) + 3 - channel_no)"
    },
    outputs={
        "last_connected_date": "date_from_unix_date(shiftright(connection, 2))",
        "last_connected_channel": channel_name("3 - (connection & 3)"),
    },
)

NO_RESPONSE_DEFAULTS = {
    "responded": "false",
    "latest_response_time": "CAST(NULL AS TIMESTAMP_NTZ)",
}

# Expects sent messages joined to their response flags.
CHAT_RESPONSES = Measure(
    rows="responded",
    aggregates={
        "chat_responded": "max(1)",
        "chat_responded_on": f"max({day_of('latest_response_time')})",
    },
)


def with_response_connections(loans: DataFrame) -> DataFrame:
    """Merge each loan's ``CHAT_RESPONSES`` into connection columns computed with ``NO_RESPONSE_DEFAULTS``."""
    is_chat_latest = f"""chat_responded_on >= last_connected_date AND last_connected_channel <> {literal(VOICE.name)}
                  OR coalesce(chat_responded_on > last_connected_date, chat_responded_on IS NOT NULL)"""
    return with_columns(
        loans,
        any_connected="greatest(any_connected, chat_responded)",
        chat_connected="greatest(chat_connected, chat_responded)",
        last_connected_date="greatest(last_connected_date, chat_responded_on)",
        last_connected_channel=f"if({is_chat_latest}, {literal(CHAT.name)}, last_connected_channel)",
    ).drop(*CHAT_RESPONSES.columns)
