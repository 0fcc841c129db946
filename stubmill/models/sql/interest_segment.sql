-- The segment that goes with a raw user row's likes.
CASE WHEN likesports THEN 'Sports' WHEN likeconcerts THEN 'Concerts'
     WHEN liketheatre OR likebroadway OR likemusicals THEN 'Shows' ELSE 'General' END
