"""Jobs for a travel business with separate data stores for shoppers, hotel reservations, tickets and currencies."""
