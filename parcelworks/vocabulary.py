"""Status, state and type constants used in the source tables and shared across jobs."""

# Request statuses, as stored in requests and tracking_events.
SENT_TO_SHIPPING = "SentToShipping"
SENT_TO_ASSETS = "SentToAssets"
PICKUP_RECEIVED = "PickupReceived"
SORTING_HUB_SCAN = "InscannedAtFacility"
DELIVERY_HUB_SCAN = "InscannedAtDH"
RETURN_HUB_SCAN = "InScanAtHub"
OUT_FOR_DELIVERY = "ShipmentOutForDelivery"
DELIVERY_ATTEMPTED = "ShipmentUndeliveredAttempted"
DELIVERED = "ShipmentDelivered"
REVERSE_COMPLETED = "ShipmentRvpCompleted"
RETURN_CONFIRMED = "ShipmentRtoConfirmed"
RETURN_COMPLETED = "ShipmentRtoCompleted"
LOST = "ShipmentLost"
PICKUP_CANCELLED = "PickupCancelled"

CANCELLED_STATUSES = (PICKUP_CANCELLED, "PickupCancel")
COMPLETED_STATUSES = (DELIVERED, REVERSE_COMPLETED)
FINAL_STATUSES = (*COMPLETED_STATUSES, RETURN_COMPLETED, LOST, *CANCELLED_STATUSES)

# The note on an event that changes the promised date.
REPROMISE_NOTE = "REPROMISE_REQUEST"

# Request types.
LARGE_FORWARD = "NONFA_FORWARD_LARGE"
LARGE_REVERSE = "NONFA_RVP_LARGE"
FORWARD_TYPES = (
    "FA_FORWARD",
    "NONFA_FORWARD",
    "FAST_FORWARD",
    LARGE_FORWARD,
    "GROCERY",
)

# Shipment states, as stored in shipments and status_history.
PICKUP_REATTEMPT = "pickup_reattempt"
OUT_FOR_PICKUP = "pickup_out_for_pickup"
PICKUP_DONE = "pickup_done"

# Maps each state that requires a client notification to the status sent in the push message.
PUSH_STATUS_BY_STATE = {
    "pickup_done": "pickup_done",
    "pickup_cancelled": "pickup_cancelled",
    "dispatched": "shipment_dispatched",
    "delivered": "shipment_delivered",
}
PUSH_STATUSES = tuple(PUSH_STATUS_BY_STATE.values())

# The carrier's own retail arm, which is not billed.
IN_HOUSE_CLIENT = "C0"
