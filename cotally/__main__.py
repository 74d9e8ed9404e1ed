from cotally.cli import main

main()
