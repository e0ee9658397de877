"""Graph analysis of observed parcel routes between hubs and of records linked by rebooking."""
