"""Site and archive profile: the fixed strings the catalog jobs depend on.

Everything that names the video site, the title conventions or the media
server's naming scheme lives here, so a deployment for another site changes
this module only.  Team and channel lookups are not here: they are tables
(``team_aliases``, ``team_channels``) read with the other inputs.
"""

from __future__ import annotations

# Clip types, as requested by a run and as labelled from a title.
FULL_GAME = "full_game"
CONDENSED_GAME = "condensed_game"
UNKNOWN = "unknown"
RUN_TYPES = (FULL_GAME, CONDENSED_GAME)

# Team name given when an alias or channel cannot be resolved.
UNKNOWN_TEAM = "Unknown Team"

# Scheme and host of canonical clip links and search addresses.
SITE_ROOT = "https://tv.example.org"
SEARCH_PATH = "/search/clip"

# Search query text per run type; {league} is the league word run parameter.
SEARCH_QUERY = {
    FULL_GAME: '"풀영상" "{league}리그"',
    CONDENSED_GAME: '"[전체HL]" "{league}리그"',
}
# Fixed search parameters after the query, in order.
SEARCH_FIXED_PARAMS = "&sort=date&isTag=false&page="

# Title patterns (Java regex).  Unicode white space, as Python's str.isspace
# defines it, never occurs inside an alias; \x1c-\x1f are white space there too.
FULL_TITLE_PATTERN = r"(?U)\A([^\-\s\x1c-\x1f]+)-([^\-\s\x1c-\x1f]+) 풀영상\z"
CONDENSED_TITLE_PATTERN = r"\A\[?전체HL\]? -?([^\n]+)\z"

# Path of a link: drop a scheme, a //host, and everything from ? or #.
LINK_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
# A ;params part of the last path segment.
LINK_PARAMS_PATTERN = r";[^/]*\z"
# Prefix removed (everywhere) from a clip link path to give the clip id.
CLIP_ID_STRIP = "/v/"

# Duration text: two or three ':'-separated ASCII digit groups.
DURATION_PATTERN = r"\A[0-9]+(?::[0-9]+){1,2}\z"

# Date text after trimming: year, month, day with '.', '-' or '/' separators.
DATE_PATTERN = r"\A([0-9]{4})[./\-] *([0-9]{1,2})[./\-] *([0-9]{1,2})\.?\z"
# Relative time after trimming: a number of minutes, hours or days, and "ago".
RELATIVE_TIME_PATTERN = r"\A([0-9]{1,4})(분|시간|일) 전\z"
RELATIVE_UNIT_MINUTES = {"분": 1, "시간": 60, "일": 1440}
# Leading or trailing white space as Python's str.strip removes it.
EDGE_SPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Media server naming: file stem pieces and suffixes.
CONDENSED_TITLE_SUFFIX = " (condensed)"
VIDEO_SUFFIX = ".mp4"
THUMBNAIL_SUFFIX = ".jpg"
TMP_PREFIX = "tmp/"
OUTPUT_PREFIX = "output/"

# MP4 tag names written into each video: artist, TV show, title, release day.
TAG_ARTIST = "©ART"
TAG_TV_SHOW = "tvsh"
TAG_TITLE = "©nam"
TAG_DAY = "©day"

# Frame grab for thumbnails: position, width in pixels (height keeps aspect), frames.
THUMBNAIL_AT = "00:00:03"
THUMBNAIL_WIDTH = 640
THUMBNAIL_FRAMES = 1

# Validation outcome codes in rule order, with the message prefix of each.
REJECT_RULES = (
    ("type_mismatch", "Clip type"),
    ("too_short", "Clip length"),
    ("too_long", "Clip length"),
    ("bad_channel", "Clip channel"),
    ("date_unknown", "Clip date unknown"),
    ("date_out_of_range", "Clip date"),
    ("home_unknown", "Home team name unknown"),
    ("away_unknown", "Away team name unknown"),
    ("team_mismatch", "Target team name"),
)
MALFORMED = "malformed_card"
MALFORMED_PREFIX = "Malformed card"
ACCEPTED = "accepted"
NO_PAGE = "no_page"
