"""Models trained on chat: mood classification, chatter segmentation, volume forecasting, recommendations and topics."""
