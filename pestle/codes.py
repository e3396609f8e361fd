"""Enums for the numeric codes used in the pharmacy's source tables."""

from enum import IntEnum


class State(IntEnum):
    """State of an order. Codes above ``CHECKOUT`` mean that the order was placed."""

    CART = 0
    PRE_CHECKOUT = 1
    CHECKOUT = 2
    CONFIRMED = 3
    SHIPPED = 4
    OUT_FOR_DELIVERY = 5
    DELIVERED = 6
    CANCELLED = 7
    RETURNED = 14
    RESCHEDULED = 17


class Channel(IntEnum):
    """Channel through which an order's state was changed or a user signed up."""

    CALL_CENTER = 0
    MOBILE = 1
    WEBSITE = 4


class Property(IntEnum):
    """Property id of an entry in a variant's ``properties`` array."""

    ITEM_CODE = 1184
    QUANTITY_PER_PACK = 1190
    DISEASE_PROFILE = 1351
    ACUTE_CHRONIC = 1352


class SyncStatus(IntEnum):
    """Status of a request to an external system."""

    PENDING = 0
    SUCCESS = 1
    FAILURE = 2


SELF_SERVICE_CHANNELS = (Channel.MOBILE, Channel.WEBSITE)
