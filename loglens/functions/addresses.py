"""Column expressions for cleaning and validating source IP addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.missing import present_text
from loglens.functions.numbers import flag

# Placeholder used as the grouping key for rows with a missing address.
UNKNOWN_ADDRESS = "nan"

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An octet is any one or two digits, or 100 to 255: 07 is valid and 007 is not.
_OCTET = "(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def clean_address(ip: Column, unknown: str = UNKNOWN_ADDRESS) -> Column:
    """Trim whitespace from the address, or return `unknown` if it is missing."""
    return F.coalesce(
        F.btrim(present_text(ip.cast("string")), F.lit(WHITE_SPACE)), F.lit(unknown)
    )


def is_valid_ipv4(address: Column) -> Column:
    """Return 1 if the entire string is a dotted-decimal IPv4 address, otherwise 0."""
    return flag(address.rlike(_IPV4))
