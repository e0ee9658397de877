"""Predictive models for bookings, parcel weights and hub volumes."""
