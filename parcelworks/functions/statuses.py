"""Column expressions for classifying request types and statuses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from parcelworks.functions.columns import ColumnOrName, column, look_up
from parcelworks.vocabulary import FORWARD_TYPES

FORWARD = "FORWARD"
REVERSE = "REVERSE"

# Maps each raw status to its client-facing name.
CLIENT_STATUSES = {
    "OutForPickupEvent": "pickup_out_for_pickup",
    "PickupRescheduledEvent": "pickup_reattempt",
    "PickupReceived": "shipment_pickup_complete",
    "PickupCancelled": "pickup_cancelled",
    "InScanAtHub": "received",
    "InscannedAtDH": "received_at_dh",
    "ShipmentOutForDelivery": "shipment_out_for_delivery",
    "ShipmentUndeliveredAttempted": "shipment_undelivered_attempted",
    "ShipmentDelivered": "shipment_delivered",
    "ShipmentLost": "shipment_lost",
    "ShipmentRtoConfirmed": "shipment_rto_confirmed",
    "ShipmentRtoCompleted": "shipment_rto_completed",
    "RtoCancelled": "shipment_rto_cancelled",
    "PickupCancel": "pickup_cancelled",
    "NotPickedAttemptedEvent": "pickup_not_picked_attempted",
    "NotPickedNotAttemptedEvent": "pickup_not_picked_unattempted",
    "PickedComplete": "pickup_done",
    "ReturnOutForDelivery": "return_out_for_delivery",
    "ReturnUndeliveredAttempted": "return_undelivered_attempted",
    "ShipmentRvpCompleted": "return_delivered",
}
# Overrides for reverse pickups, and the default for unmapped statuses.
REVERSE_CLIENT_STATUSES = {
    "OutForPickupEvent": "out_for_pickup",
    "InScanAtHub": "return_received",
}
DEFAULT_CLIENT_STATUS = "Created"


def direction(
    sr_type: ColumnOrName, forward_types: Sequence[str] = FORWARD_TYPES
) -> Column:
    """Return ``FORWARD`` for types in ``forward_types`` and ``REVERSE`` for all others, including null."""
    return when(column(sr_type).isin(list(forward_types)), FORWARD).otherwise(REVERSE)


def seller_type(sr_type: ColumnOrName) -> Column:
    """Return ``FBF`` for platform-fulfilled request types and ``NFBF`` for seller-fulfilled ones."""
    return when(column(sr_type).startswith("FA_"), "FBF").otherwise("NFBF")


def to_client_status(status: ColumnOrName, request_direction: ColumnOrName) -> Column:
    """Map a raw status to its client-facing name."""
    reverse_status = when(
        column(request_direction) == REVERSE, look_up(status, REVERSE_CLIENT_STATUSES)
    )
    return coalesce(
        reverse_status, look_up(status, CLIENT_STATUSES), lit(DEFAULT_CLIENT_STATUS)
    )
