"""Parameters shared by the masking pipelines."""

from __future__ import annotations

from dataclasses import dataclass

# EMR accounts whose login and credentials are kept (compared ignoring case).
EMR_ALLOW_LIST = ("admin", "superman", "superuser")
# LAB and ERP accounts whose login is kept (compared exactly).
LAB_ALLOW_LIST = ("admin",)
ERP_ALLOW_LIST = ("admin",)


@dataclass(frozen=True)
class MaskSettings:
    """What a masking run needs.

    ``secret`` keys every random draw: the same secret repeats the run
    exactly, and anyone holding it can undo the date shifts, so keep it
    private.  ``as_of`` stands in for the clock.  ``profile`` is ``full`` or
    ``lite`` (names cut to 20 characters, patients need a preferred address,
    more ERP fields masked).  ``prefixes`` are identifier prefixes to draw
    from; by default the distinct upper-cased first three characters of the
    main (type 3) identifiers.  ``main_identifier_name`` names the type that
    new identifiers get where a table of types is given; without a name, or
    without that table, they get type ``main_identifier_type``.
    """

    secret: str
    as_of: str = "2027-01-01 00:00:00"
    profile: str = "full"
    prefixes: tuple | None = None
    password: str = "masked-password"
    salt: str = "masked-salt"
    lab_password: str = "masked-password"
    erp_password: str = "masked-password"
    main_identifier_type: int = 3
    main_identifier_name: str | None = None

    @property
    def lite(self) -> bool:
        return self.profile == "lite"

    @property
    def name_max_len(self) -> int | None:
        return 20 if self.lite else None
