-- Publishing a reading and decoding it again changes nothing.
-- include: meter_normalisation
