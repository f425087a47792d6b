-- Every delivered message, redeliveries included.
SELECT seq, value FROM ride_messages
