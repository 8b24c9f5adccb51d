"""Name validation and space resolution."""

import hashlib
import re
from collections.abc import Sequence

# Names cannot contain slashes, dots or double underscores, so they are path-safe and can be split after joining.
NAME_PATTERN = "[a-z0-9]++(?:_[a-z0-9]++)*+"
SPACE_SEPARATOR = "__"
SPACE_PATTERN = f"{NAME_PATTERN}(?:{SPACE_SEPARATOR}{NAME_PATTERN})*+"

DEFAULT_SECTOR = "lake"
DEFAULT_ZONE = "default"
PERSONAL_SPACES = "users"
LATEST_SUFFIX = "_latest"


def is_name(text: object) -> bool:
    return isinstance(text, str) and re.fullmatch(NAME_PATTERN, text) is not None


def validate_name(text: str, kind: str) -> str:
    if not is_name(text):
        raise ValueError(
            f"Invalid {kind} name {text!r}: use a-z and 0-9, with single underscores between"
        )
    return text


def sanitize_name(text: str) -> str:
    """Convert any text to a valid name. Modified names get a short hash suffix to avoid collisions."""
    if is_name(text):
        return text
    digest = hashlib.sha256(text.encode()).hexdigest()[:8]
    return "_".join([*re.findall("[a-z0-9]+", text[:100].lower()), digest])


def resolve_groups(
    user: str, default_space: Sequence[str] | None, groups: Sequence[str] | None
) -> list[str]:
    """Return the groups that identify the requested space.

    If a default space is set, `groups` overrides it. Otherwise, `groups` is nested under the user's personal space.
    """
    if isinstance(groups, str) or isinstance(default_space, str):
        raise TypeError("A space is a list of group names, not a single string")
    if default_space:
        return list(groups or default_space)
    return [PERSONAL_SPACES, user, *(groups or ())]
